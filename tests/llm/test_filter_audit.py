import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from topicmill.llm import execution
from topicmill.llm.filter_audit import PackedCounters, TextFilters, audit_orders
from topicmill.llm.queries import filter_interactions
from topicmill.llm.queries_sql import FILTER_INTERACTIONS
from topicmill.operators.relational import create_local_df
from topicmill.runtime import MAX_LOOKUP_BYTES

# Texts on either side of each threshold, and one that fails every filter.
BOUNDARY_TEXTS = [
    generate_text(1, 199),
    generate_text(1, 200),
    "a a b b",
    "a a a b b",
    "A" + "😀" * 49,
    "A" + "😀" * 48,
    *["A| A| A|"] * 30,
]
DOCS = [
    (doc_id, text, [None, "", "web", "web"][i % 4])
    for i, (doc_id, text) in enumerate(
        [*EDGE_CASE_ROWS, *enumerate(BOUNDARY_TEXTS, 20), (None, "one")]
    )
]
LABELS = [
    (1, 1, 0),
    (4, 1, 1),
    (4, 1, 0),
    (5, None, 1),
    (21, 1, None),
    (30, 0, 1),
    (None, 1, 1),
    (999, 1, 1),
]


def reference_failures(doc_id, text):
    words = (text := text or "").encode().split()
    earlier_texts = [
        other_text or ""
        for other_id, other_text, _ in DOCS
        if None not in (other_id, doc_id) and other_id < doc_id
    ]
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": text in earlier_texts,
    }
    return {filter_id for filter_id, fails in failure_flags.items() if fails}


def reference_audit(group):
    """Apply the filters step by step, in every possible order, to the documents of one source group."""
    docs = [
        (doc_id, reference_failures(doc_id, text))
        for doc_id, text, source in DOCS
        if (source or "") == group
    ]
    positive_ids = [
        {row[0] for row in LABELS if row[column] == 1} - {None} for column in (1, 2)
    ]
    rows, shapley = [], Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        remaining = docs
        for step, filter_id in enumerate(order, 1):
            removed = [doc_id for doc_id, failed in remaining if filter_id in failed]
            remaining = [
                (doc_id, failed)
                for doc_id, failed in remaining
                if filter_id not in failed
            ]
            failure_sets = [failed for _, failed in docs if filter_id in failed]
            counts = (
                len(remaining),
                len(removed),
                len(failure_sets) - len(removed),
                failure_sets.count({filter_id}),
            )
            rows.append(
                (
                    group,
                    order,
                    step,
                    *counts,
                    *(sum(doc_id in ids for doc_id in removed) for ids in positive_ids),
                )
            )
            shapley[filter_id] += len(removed)
    return [(*row, shapley[row[1][row[2] - 1]]) for row in rows]


def run_audit(spark, docs, labels):
    docs = with_conflicting_columns(
        create_local_df(spark, docs, "doc_id bigint, text string, source string")
    )
    labels = with_conflicting_columns(
        create_local_df(spark, labels, "doc_id bigint, quality int, toxic int")
    )
    return TextFilters().audit(docs, labels, col("source"))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_edge_cases_match_reference_audit(
    spark, set_conf, monkeypatch, broadcast_bytes
):
    set_conf(MAX_LOOKUP_BYTES, broadcast_bytes)
    monkeypatch.setattr(execution, "ROWS_PER_SALT", 4)
    assert_same_rows(
        run_audit(spark, DOCS, LABELS), reference_audit("") + reference_audit("web")
    )


def test_empty_tables(spark):
    assert run_audit(spark, [], LABELS).collect() == []
    totals = run_audit(spark, DOCS[:1], []).agg(
        F.count("*"), F.sum("removed"), F.sum("good_lost")
    )
    assert totals.first() == (600, 120, 0)


def test_audits_arbitrary_predicates(spark):
    df = create_local_df(spark, [(1,), (2,), (3,), (None,)], "value int")
    audit = audit_orders(df, lit(7), {"x": col("value") > 1, "y": col("value") > 2})
    expected = [
        ("xy", 1, 2, 2, 0, 1, 3),
        ("xy", 2, 2, 0, 1, 0, 1),
        ("yx", 1, 3, 1, 0, 0, 1),
        ("yx", 2, 2, 1, 1, 1, 3),
    ]
    assert_same_rows(audit, [("7", *row) for row in expected])
    with pytest.raises(ValueError, match="one letter"):
        audit_orders(df, lit(7), {"long": lit(True)})


def test_packed_counters_hold_large_counts_without_carry():
    counters = PackedCounters("ABCDE", ["good"])
    max_count = (2**63 - 1) // 120
    unit_totals, max_totals = (
        counters.unpack(counters.total([0b100001], [count])).tolist()
        for count in (1, max_count)
    )
    assert (
        max_totals == [[max_count * value for value in row] for row in unit_totals]
        and max(unit_totals[-1]) == 120
    )
    with pytest.raises(OverflowError):
        counters.total([1, 2], [max_count, 1])


def test_sample_documents_match_duckdb(spark, sample_dir):
    expected = run_duckdb_query(FILTER_INTERACTIONS, sample_dir, "documents", "labels")
    assert_same_rows(filter_interactions(spark, sample_dir), expected)
