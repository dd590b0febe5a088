"""Count the documents removed at each step of every filter ordering, in a single pass.

A document's bitmask of failed filters determines its outcome in all orderings. Each mask therefore maps to
one packed integer, with a 64-bit field for every counter at every step. Adding these integers sums all fields
at once, and the total for each group (``part``) is unpacked into output rows. Documents are pre-aggregated by
group and mask, so even a skewed group containing most of the corpus reduces to a few rows.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    unhex,
    when,
)

from topicmill.llm.execution import broadcast_or_salted_join, map_groups, materialize

# The result has one row per step of every ordering, which is 35,280 rows per group for seven filters.
MAX_FILTERS = 7

_COUNTER_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class PackedCounters:
    """Layout of the packed integers: one field per ordering, step and counter. Filters have single-letter names.

    The counters are ``kept``, ``removed``, ``redundant``, ``unique_fails``, each ``<label>_lost``, and ``shapley``.
    """

    letters: str
    labels: Sequence[str] = ()
    _known: dict[int, int] = field(default_factory=dict, repr=False, compare=False)

    @property
    def counts(self) -> list[str]:
        return [
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *(f"{label}_lost" for label in self.labels),
            "shapley",
        ]

    @property
    def orders(self) -> list[str]:
        return ["".join(order) for order in itertools.permutations(self.letters)]

    def pack(self, mask: int) -> int:
        """Pack one document's counters. The low bits of ``mask`` encode filter failures, followed by label bits."""
        if mask not in self._known:
            orders = np.array(list(itertools.permutations(range(len(self.letters)))))
            fails = (mask >> orders) & 1
            cum_fails = fails.cumsum(1)
            removed = fails * (cum_fails == 1)
            losses = [
                removed * ((mask >> bit) & 1)
                for bit, _ in enumerate(self.labels, len(self.letters))
            ]
            shapley = np.bincount(orders[removed > 0], minlength=len(self.letters))[
                orders
            ]
            fields = [
                cum_fails == 0,
                removed,
                fails - removed,
                fails * (cum_fails[:, -1:] == 1),
                *losses,
                shapley,
            ]
            self._known[mask] = int.from_bytes(
                np.stack(fields).astype(_COUNTER_DTYPE).tobytes(), "little"
            )
        return self._known[mask]

    def total(self, masks: Sequence[int], doc_counts: Sequence[int]) -> int:
        """Sum packed counters weighted by each mask's document count. Raises if a field could overflow."""
        # A document's contribution to any field is at most the number of orderings.
        if (
            sum(doc_counts) * math.factorial(len(self.letters))
            > np.iinfo(_COUNTER_DTYPE).max
        ):
            raise OverflowError(
                f"the counts of {sum(doc_counts)} documents don't fit 64 bits"
            )
        return sum(self.pack(mask) * count for mask, count in zip(masks, doc_counts))

    def unpack(self, total: int) -> np.ndarray:
        """Unpack ``total`` into an array with one row per counter and one column per (ordering, step) pair."""
        num_steps = math.factorial(len(self.letters)) * len(self.letters)
        data = total.to_bytes(
            len(self.counts) * num_steps * _COUNTER_DTYPE.itemsize, "little"
        )
        return np.frombuffer(data, _COUNTER_DTYPE).reshape(-1, num_steps)


def audit_orders(
    df: DataFrame,
    part: Column,
    failures: Mapping[str, Column],
    labels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return row counts for each ``part``, ``filter_order`` and one-based ``step``, including zero counts.

    ``failures`` maps each filter's letter to its failure condition. ``kept`` counts rows remaining after the step,
    ``removed`` those dropped by it, ``redundant`` those that fail its filter but were already dropped, and
    ``unique_fails`` those that fail only its filter. ``<label>_lost`` counts removed rows matching a condition in
    ``labels``. ``shapley`` sums the rows removed by the step's filter across all orderings, at any position.

    Null conditions are false and a null ``part`` becomes "". Duplicate rows each count, and empty input yields no rows.
    """
    if not 1 <= len(failures) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in failures
    ):
        raise ValueError(f"name from 1 to {MAX_FILTERS} filters by one letter each")
    counters = PackedCounters("".join(failures), list(labels or {}))
    conditions = [*failures.values(), *(labels or {}).values()]
    mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
    masks_df = df.select(
        coalesce(part.cast("string"), lit("")).alias("part"), mask.alias("mask")
    )
    orders, steps = zip(
        *itertools.product(counters.orders, range(1, len(failures) + 1))
    )

    def audit_group(mask_counts: pa.Table) -> list:
        total = counters.total(
            mask_counts["mask"].to_pylist(), mask_counts["count"].to_pylist()
        )
        return [
            pa.repeat(mask_counts["part"][0], len(steps)),
            orders,
            steps,
            *counters.unpack(total),
        ]

    schema = "part string, filter_order string, step int, " + ", ".join(
        f"`{name}` bigint" for name in counters.counts
    )
    return map_groups(
        masks_df.groupBy("part", "mask").count(), "part", audit_group, schema
    )


@dataclass(frozen=True)
class TextFilters:
    """Five common document-level filters. Words are delimited by ASCII whitespace.

    A text fails A if it has too few words, B if too few are distinct, C if too many of its code points are A-Z,
    D if it contains any of the ``symbols``, and E if it duplicates any text in the table with a smaller ``doc_id``.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capitals_percent: int = 2
    symbols: str = "[#$%&*|]"

    def failures(self, docs: DataFrame, part: Column) -> DataFrame:
        """Return ``doc_id``, ``part`` and failure flags ``A`` to ``E`` per row. Texts are read once and never shuffled.

        Null texts are treated as empty. Rows tied for a text's smallest ID all pass E, as do rows with a null ID.
        """
        text = coalesce(col("text").cast("string"), lit(""))
        df = docs.select("doc_id", part.alias("part"), text.alias("text"))
        df = df.withColumn(
            "words", regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
        )
        num_words, num_distinct, num_capitals, num_chars = (
            count.cast("bigint")
            for count in (
                size("words"),
                size(array_distinct("words")),
                regexp_count("text", lit("[A-Z]")),
                length("text"),
            )
        )
        flags_df = df.select(
            "doc_id",
            "part",
            (num_words < self.min_words).alias("A"),
            (100 * num_distinct < self.min_distinct_percent * num_words).alias("B"),
            (100 * num_capitals > self.max_capitals_percent * num_chars).alias("C"),
            col("text").rlike(self.symbols).alias("D"),
            unhex(sha2("text", 256)).alias("digest"),
        )
        flags_df = materialize(flags_df, "verdicts")
        id_ranges_df = flags_df.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicates_df = materialize(
            id_ranges_df.filter("first < last").drop("last"), "repeated"
        )
        is_duplicate = coalesce(col("doc_id") > col("first"), lit(False))
        return (
            broadcast_or_salted_join(flags_df, duplicates_df, "digest")
            .withColumn("E", is_duplicate)
            .drop("digest", "first")
        )

    def audit(self, docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
        """Run ``audit_orders`` for these filters, deriving ``good_lost`` and ``toxic_lost`` from ``labels``.

        A document is good or toxic if any ``labels`` row for its ``doc_id`` has ``quality`` or ``toxic`` set to 1,
        respectively. Unlabeled documents are neither. Other input columns are ignored, and texts are not truncated.
        """
        conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
        label_flags_df = labels.groupBy("doc_id").agg(
            *(bool_or(expr).alias(name) for name, expr in conditions.items())
        )
        labeled_df = broadcast_or_salted_join(
            self.failures(docs, part),
            materialize(label_flags_df.filter("good OR toxic"), "labels"),
            "doc_id",
        )
        return audit_orders(
            labeled_df,
            col("part"),
            *({name: col(name) for name in names} for names in ("ABCDE", conditions)),
        )
