"""Cluster near-duplicate documents with an exact, grouped prefix-filter join on word shingles.

Identical texts are deduplicated to one node, and nodes with the same prefix and size form one group. Only
groups are indexed, and group pairs go through the size and positional filters before members are compared.

A cluster can have a quadratic number of edges, but a spanning tree is enough to identify it. Members are
therefore first verified only against the leaders of their posting lists. Candidate pairs that still span
two connected components are then verified in tiles of bounded size, so no cluster is left split.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl,
    octet_length,
    posexplode,
    reverse,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from topicmill.llm.arrays import lengths_to_offsets, concat_ranges
from topicmill.llm.components import connected_components
from topicmill.llm.execution import (
    map_batches,
    salted_join,
    materialize,
    iter_text_slices,
    unique_column_name,
)
from topicmill.llm.shingles import shared_prefixes, shingle_sets
from topicmill.operators.relational import skew_safe_join

# Fixed overhead per member when sizing tiles, added to the member's shingle count.
_MEMBER_COST = 200


def _text_key() -> Column:
    """Return the deduplication key: a hash of the text, or ``doc_id`` for blank texts, which match nothing."""
    text_hash = when(
        col("text").rlike(r"[^ \t-\r]"), unhex(sha2(col("text").cast("string"), 256))
    )
    return coalesce(text_hash, col("doc_id").cast("string").cast("binary"), lit(b""))


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text, with its ``first`` row by id and its row ``count``."""
    rank = struct(col("doc_id").isNull().alias("unnamed"), "doc_id")
    keyed_docs = docs.select(
        _text_key().alias("key"), rank.alias("rank"), struct("*").alias("first")
    )
    texts = keyed_docs.groupBy("key").agg(
        F.min("rank").alias("rank"),
        min_by("first", "rank").alias("first"),
        count("*").alias("count"),
    )
    extra_columns = {
        "node": monotonically_increasing_id(),
        "bytes": octet_length("first.text"),
    }
    return materialize(texts.withColumns(extra_columns), "texts")


class _Tile:
    """A bounded batch of shingle sets and their ``labels``, whose left side is verified against its right side."""

    def __init__(self, members: Iterable[tuple], threshold: Fraction):
        _, *columns, self._sets = zip(*members)
        *self.labels, self._reaches, self._is_left, self._is_right = map(
            np.array, columns
        )
        self._threshold = threshold

    def matches(self, components: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left member with its matches in other ``components``, which may be merged during iteration.

        Each pair is yielded at most once, even if its members are on both sides.
        """
        sizes, (numerator, denominator) = (
            np.array([len(hashes) for hashes in self._sets]),
            self._threshold.as_integer_ratio(),
        )
        shingle_ids, unique_shingles = pd.factorize(np.concatenate(self._sets))
        offsets = lengths_to_offsets(sizes)
        left_mask = np.zeros(len(unique_shingles), np.int32)
        max_sizes = self._reaches
        is_right = self._is_right.copy()
        for left in np.flatnonzero(self._is_left):
            is_right[left] = False
            is_candidate = (
                is_right
                & (sizes <= max_sizes[left])
                & (max_sizes >= sizes[left])
                & (components != components[left])
            )
            if len(candidates := np.flatnonzero(is_candidate)):
                left_mask[
                    left_ids := shingle_ids[offsets[left] : offsets[left + 1]]
                ] = 1
                hits = left_mask.take(
                    shingle_ids.take(
                        concat_ranges(offsets[candidates], sizes[candidates])
                    )
                )
                overlaps, left_mask[left_ids] = (
                    np.add.reduceat(
                        hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                    ),
                    0,
                )
                yield left, candidates[
                    denominator * overlaps
                    >= numerator * (sizes[left] + sizes[candidates] - overlaps)
                ]


def _spanning_edges(tile: _Tile) -> Iterator[tuple[int, int]]:
    """Yield edges between the components in a tile, skipping pairs that are already connected."""
    (components,) = tile.labels
    for left, neighbors in tile.matches(components):
        for other in set(components[neighbors].tolist()):
            yield int(components[left]), other
            components[components == other] = components[left]


def _count_neighbors(tile: _Tile) -> Iterator[tuple[int, int]]:
    """Return each node with its neighbor count in the tile, weighting every neighbor by its row count."""
    nodes, row_counts = tile.labels
    neighbor_counts = np.zeros(len(nodes), np.int64)
    for left, neighbors in tile.matches(nodes):
        neighbor_counts[left] += row_counts[neighbors].sum()
        neighbor_counts[neighbors] += row_counts[left]
    return zip(nodes.tolist(), neighbor_counts.tolist())


def _select_node_texts(texts: DataFrame, *extra_columns: str) -> DataFrame:
    return texts.selectExpr("node", "string(first.text) AS text", *extra_columns)


def _join_results_to_docs(
    docs: DataFrame, texts: DataFrame, results: DataFrame
) -> DataFrame:
    """Left join ``results`` back to ``docs`` on the text ``key``."""
    join_key = unique_column_name("key", docs)
    keyed_docs = docs.drop(*results.drop("key").columns).withColumn(
        join_key, _text_key()
    )
    key_counts = texts.select(col("key").alias(join_key), "count")
    return salted_join(
        keyed_docs,
        results.withColumnRenamed("key", join_key),
        join_key,
        "left",
        key_counts,
    ).drop(join_key)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is a single
    shingle; a blank or null text has no shingles and matches nothing. Shingles are compared by 64-bit hash.
    Each side of a tile holds about ``tile_shingles`` shingles, which does not affect results. Long texts are
    not truncated, so every task that processes one needs memory proportional to its length.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    tile_shingles: int = 100_000

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1 and threshold above 0 and at most 1"
            )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

        Duplicate rows are all returned, in the same component. Sharing an id does not connect two rows. The
        component id is null only if all ids in the component are null. Empty input gives empty output.
        """
        texts = _deduplicate_texts(docs.select("doc_id", "text"))
        return _join_results_to_docs(
            docs,
            texts,
            self._classes(texts).select("key", "n_shingles", "component_id"),
        )

    def count_links(self, docs: DataFrame) -> DataFrame:
        """Add the ``classify`` columns and ``n_links``, the exact number of other rows similar to each row.

        Identical texts are compared once and weighted by their row count; blank texts have no links.
        The distinct texts in each component are compared in tiles, so memory stays bounded and pairs are never
        materialized as rows. Unlike in ``classify``, the work is quadratic in the number of those texts.
        """
        texts, (numerator, denominator) = (
            _deduplicate_texts(docs.select("doc_id", "text")),
            self.threshold.as_integer_ratio(),
        )
        nodes = materialize(
            self._classes(texts).join(
                texts.select("node", col("count").alias("copies")), "node"
            ),
            "nodes",
        )
        multi_node_components = (
            nodes.where("node != keeper").select("keeper").distinct()
        )
        entries = salted_join(nodes, multi_node_components, "keeper").selectExpr(
            "*",
            "keeper AS list",
            "n_shingles AS size",
            f"n_shingles * {denominator} DIV {numerator} AS reach",
            "true AS open",
        )
        tiles = self._tiles(
            entries.withColumn("own", col("node")),
            _select_node_texts(texts),
            ["own", "copies"],
        )
        neighbor_counts = self._map_tiles(
            tiles, _count_neighbors, "node bigint, n bigint"
        )
        link_counts = nodes.join(
            neighbor_counts.groupBy("node").agg(F.sum("n").alias("n")), "node", "left"
        ).selectExpr(
            "key",
            "n_shingles",
            "component_id",
            "nvl(n, 0) + if(n_shingles > 0, copies - 1, 0) AS n_links",
        )
        return _join_results_to_docs(docs, texts, link_counts)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per ``classify`` component, choosing the smallest ``doc_id`` and preserving all columns."""
        texts = _deduplicate_texts(docs)
        duplicates = materialize(
            self._classes(texts).where("node != keeper").select("node", "keeper"),
            "copies",
        )
        return (
            skew_safe_join(texts, duplicates, "node", "node")
            .where("keeper IS NULL")
            .select("first.*")
        )

    def _classes(self, texts: DataFrame) -> DataFrame:
        """Return each node's ``key``, ``n_shingles``, ``component_id`` and component representative (``keeper``)."""
        node_texts = _select_node_texts(texts)
        prefixes = shared_prefixes(
            _select_node_texts(texts, "bytes"), self.width, self.threshold
        )
        prefixes = materialize(
            prefixes.withColumn(
                "group", when(size("prefix") > 0, xxhash64("size", "prefix"))
            ),
            "prefixes",
        )
        members = prefixes.where("group IS NOT NULL")
        index = materialize(self._index(members), "index")

        initial_components = connected_components(
            self._verify(self._lists_of_leaders(index, members), node_texts)
        )
        assignments = members.join(initial_components, "node", "left").selectExpr(
            "node", "group", "nvl(component, node) AS component"
        )
        remaining_edges = self._verify(
            self._undecided_lists(index, materialize(assignments, "members")),
            node_texts,
        )
        components = connected_components(initial_components.union(remaining_edges))

        nodes = texts.select("node", "key", "rank").join(
            prefixes.select("node", "size"), "node", "left"
        )
        nodes = materialize(
            nodes.join(components, "node", "left").withColumn(
                "component", nvl("component", "node")
            ),
            "classes",
        )
        representatives = nodes.groupBy("component").agg(
            F.min(struct("rank", "node")).alias("first")
        )
        return salted_join(nodes, representatives, "component").selectExpr(
            "node",
            "key",
            "nvl(size, 0) AS n_shingles",
            "first.rank.doc_id AS component_id",
            "first.node AS keeper",
        )

    def _index(self, members: DataFrame) -> DataFrame:
        """Build the inverted index: one entry per group and prefix token, with the group's smallest node as ``leader``.

        If a token is the first one that two sets share, their overlap is bounded by the tokens from that position on.
        ``reach`` is the largest candidate size for which that overlap meets the threshold, so a pair passes the
        size and positional filters if and only if each set's size is at most the other's ``reach``.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        groups = members.groupBy("group", "size", "prefix").agg(
            F.min("node").alias("leader")
        )
        entries = groups.select(
            "group",
            "size",
            "leader",
            posexplode(reverse("prefix")).alias("after", "token"),
        )
        max_overlap = (
            f"(size * {numerator} + {denominator - 1}) DIV {denominator} + after"
        )
        return entries.withColumn(
            "reach",
            expr(f"({max_overlap}) * {numerator + denominator} DIV {numerator} - size"),
        )

    @staticmethod
    def _lists_of_leaders(index: DataFrame, members: DataFrame) -> DataFrame:
        """Pair each group with its own leader and, per token, the leader of the group where that token occurs earliest."""
        earliest = F.max(
            struct(
                (col("reach") / col("size")).alias("share"), "leader", "size", "reach"
            )
        )
        pairs = salted_join(
            index, index.groupBy("token").agg(earliest.alias("best")), "token"
        )
        candidates = pairs.where("size <= best.reach AND best.size <= reach").select(
            "group", "best.leader", "best.size"
        )
        pairs = candidates.union(
            index.where("after = 0").select("group", "leader", "size")
        ).distinct()

        expanded = salted_join(
            members.select("group", "node", "size"),
            pairs.toDF("group", "list", "led"),
            "group",
        )
        followers = materialize(expanded.where("node != list"), "followers")
        leaders = followers.selectExpr("list", "list AS node", "led AS size").distinct()
        entries = followers.select("list", "node", "size").union(leaders)
        return entries.selectExpr(
            "*", "node AS component", f"{1 << 62} AS reach", "node = list AS open"
        )

    @staticmethod
    def _undecided_lists(index: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return posting lists that span multiple components, marking members outside the largest one as ``open``.

        Lists are filtered per cell (a group and component pair) before being expanded to individual members.
        """
        cells = assignments.groupBy("group", "component").count()
        cell_key = xxhash64("group", "component")
        entries = materialize(
            salted_join(
                cells, index.select("group", "token", "size", "reach"), "group"
            ),
            "entries",
        )
        size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        component_stats = entries.groupBy("token", "component").agg(
            F.sum("count").alias("count"), *size_bounds
        )
        list_stats = component_stats.groupBy("token").agg(
            count("*").alias("classes"),
            F.max(struct("count", "component")).alias("main"),
            struct(*size_bounds).alias("any"),
        )
        entries = salted_join(entries, list_stats.where("classes > 1"), "token")
        entries = entries.where("size <= any.reach AND any.size <= reach").withColumn(
            "cell", cell_key
        )
        entries = entries.selectExpr(
            "token AS list",
            "cell",
            "size",
            "reach",
            "component != main.component AS open",
        )
        entries = materialize(entries, "entries")

        # Deduplicate lists with identical entries. Keep the one with the earliest token, which admits the most pairs.
        is_open = col("open")
        list_stats = entries.groupBy("list").agg(
            struct(
                F.sum(col("cell").cast("decimal(38)")),
                F.min("cell"),
                count("*").alias("n"),
            ).alias("content"),
            F.sum("reach").alias("slack"),
            F.min(when(is_open, col("size"))).alias("open_size"),
            F.max(when(is_open, col("reach"))).alias("open_reach"),
        )
        earliest = F.max(struct("slack", "list", "open_size", "open_reach")).alias(
            "first"
        )
        list_stats = (
            list_stats.where("content.n > 1 AND open_size IS NOT NULL")
            .groupBy("content")
            .agg(earliest)
            .select("first.*")
        )
        entries = salted_join(entries, list_stats, "list").where(
            "open OR (size <= open_reach AND open_size <= reach)"
        )
        return salted_join(assignments.withColumn("cell", cell_key), entries, "cell")

    def _verify(self, entries: DataFrame, node_texts: DataFrame) -> DataFrame:
        """Verify the candidates in each ``list`` and return edges connecting the components of similar members."""
        tiles = self._tiles(entries, node_texts, ["component"])
        return self._map_tiles(tiles, _spanning_edges, "node bigint, component bigint")

    def _tiles(
        self, entries: DataFrame, node_texts: DataFrame, label_columns: list[str]
    ) -> DataFrame:
        """Partition members and their texts by tile. Each pair in a ``list`` with an ``open`` member is in one tile.

        Open and non-open members are hashed into separate blocks, and a tile pairs an open block with itself or a
        later block. Tasks hold one tile at a time, and pairs are never materialized as rows.
        """
        entries = materialize(
            entries.select("list", "node", "size", "reach", *label_columns, "open"),
            "lists",
        )
        cost_template = (
            f"sum(if({{}}, size + {_MEMBER_COST}, 0)) / {self.tile_shingles}"
        )
        num_blocks = [
            ceil(expr(cost_template.format(condition)))
            for condition in ("open", "NOT open")
        ]
        block_counts = entries.groupBy("list").agg(
            num_blocks[0].alias("opens"),
            (num_blocks[0] + num_blocks[1]).alias("blocks"),
        )
        block_expr = "if(open, pmod(xxhash64(node), opens), opens + pmod(xxhash64(node), blocks - opens))"
        block_pairs = salted_join(entries, block_counts, "list").selectExpr(
            "*",
            f"{block_expr} AS block",
            "explode(sequence(0, if(open, blocks, opens) - 1)) AS other",
        )
        tiles = block_pairs.selectExpr(
            "node",
            "xxhash64(list, least(block, other), greatest(block, other)) AS tile",
            *label_columns,
            "reach",
            "block <= other AS left",
            "block >= other AS right",
        )
        tiles = materialize(tiles, "tiles")
        node_counts = materialize(tiles.groupBy("node").count(), "uses")
        required_texts = skew_safe_join(
            node_texts, node_counts.select("node"), "node", "node", "inner"
        )
        tile_members = (
            salted_join(tiles, required_texts, "node", counts=node_counts)
            .drop("node")
            .repartition("tile")
        )
        return tile_members.sortWithinPartitions("tile")

    def _map_tiles(
        self, tiles: DataFrame, func: Callable[[_Tile], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each tile and return the resulting rows with the given ``schema``."""
        width, threshold = self.width, self.threshold

        def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for chunk in iter_text_slices(batches):
                hashes, sizes = shingle_sets(chunk["text"], width)
                yield from zip(
                    *chunk.drop_columns("text").to_pydict().values(),
                    np.split(hashes, np.cumsum(sizes)),
                )

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            by_tile = itertools.groupby(
                iter_members(batches), key=lambda member: member[0]
            )
            rows = (row for _, tile in by_tile for row in func(_Tile(tile, threshold)))
            return (list(zip(*chunk)) for chunk in itertools.batched(rows, 100_000))

        return map_batches(tiles, process_partition, schema)
