"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from topicmill.llm.execution import map_batches, salted_join, materialize


def _union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: link each edge's larger root to its smaller root, then apply path compression."""
    roots = np.arange(num_nodes)
    while not np.array_equal(left := roots[left], right := roots[right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Replace each batch's edges with one edge from each non-root node to the smallest node reachable in the batch."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        nodes = endpoints.unique().sort()
        roots = _union_find(
            len(nodes), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        )
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield nodes.take(children), nodes.take(roots[children])


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one outgoing edge, which points to a root."""
    endpoints_df = edges.selectExpr("stack(2, node, 1, component, 0) AS (node, points)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees_df.filter("points = 1 AND edges > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest node reachable from it.

    ``edges`` has two columns of the same integer or string type. The smallest node of each component (its root)
    is omitted from the result. Edges with a null endpoint, self-loops and duplicate edges are ignored.

    Each iteration moves the endpoints of every edge to their smallest neighbours, which halves path lengths,
    and merges nodes that are connected within a batch. Minima are computed by aggregation and joins are salted,
    so no single task holds all the edges of a high-degree node.
    """
    node_type = edges.dtypes[0][1]
    schema = f"node {node_type}, component {node_type}"
    edges = materialize(
        map_batches(
            edges.toDF("node", "component").dropna(), _contract_to_stars, schema
        ),
        "edges",
    )
    while not _has_converged(edges):
        parents_df = materialize(
            edges.groupBy("node").agg(F.min("component").alias("parent")), "parents"
        )
        # Keep each node's edge to its parent, and link its other smaller neighbours to that parent.
        linked_df = salted_join(edges, parents_df, "node").selectExpr(
            "if(component = parent, node, component) AS child", "parent AS node"
        )
        ancestors_df = salted_join(
            materialize(linked_df.distinct(), "edges"), parents_df, "node", "left"
        )
        edges = materialize(
            map_batches(
                ancestors_df.select("child", coalesce("parent", "node")),
                _contract_to_stars,
                schema,
            ),
            "edges",
        )
    return edges
