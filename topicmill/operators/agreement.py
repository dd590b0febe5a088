"""Agreement metrics for two clusterings of the same items, computed from their contingency table.

A contingency table has one row per observed pair of labels, with its item count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, nvl, try_divide

from topicmill.runtime import materialize


def with_adjusted_rand(
    contingency: DataFrame, left_col: str, right_col: str, count_col: str
) -> DataFrame:
    """Add the ``adjusted_rand`` index: 1 for identical clusterings and about 0 for independent ones."""
    table = materialize(contingency)
    pair_counts = _Marginals(table, count_col, lambda n: n * (n - 1) / 2)
    a = pair_counts.over(left_col)
    b = pair_counts.over(right_col)
    expected = a * try_divide(b, pair_counts.over())
    ari = try_divide(
        pair_counts.over(left_col, right_col) - expected, (a + b) / 2 - expected
    )
    return table.withColumn("adjusted_rand", nvl(ari, lit(1.0)))


def with_purity_and_nmi(
    contingency: DataFrame, cluster_col: str, label_col: str, count_col: str
) -> DataFrame:
    """Add ``purity``, the fraction of items with their cluster's most frequent label, and ``nmi``.

    NMI is the mutual information divided by the mean of the two entropies, or 1 if both are zero.
    """
    table = materialize(contingency)
    total = table.agg(F.sum(count_col)).first()[0] or 1
    entropies = _Marginals(table, count_col, lambda n: -n / total * log(n / total))
    entropy_sum = entropies.over(cluster_col) + entropies.over(label_col)
    mutual_info = greatest(
        entropy_sum - entropies.over(cluster_col, label_col), lit(0.0)
    )
    majority_count = (
        table.groupBy(cluster_col)
        .agg(F.max(count_col).alias("items"))
        .agg(F.sum("items"))
        .scalar()
    )
    return table.withColumns(
        {
            "purity": majority_count / total,
            "nmi": nvl(try_divide(2 * mutual_info, entropy_sum), lit(1.0)),
        }
    )


class _Marginals:
    """Sums a function of group sizes over any grouping of a contingency table."""

    def __init__(
        self, table: DataFrame, count_col: str, term_fn: Callable[[Column], Column]
    ):
        self._table = table
        self._count = count_col
        self._of_size = term_fn

    def over(self, *group_cols: str) -> Column:
        sizes = self._table.groupBy(*group_cols).agg(
            F.sum(self._count).cast("double").alias("items")
        )
        return sizes.agg(F.sum(self._of_size(col("items")))).scalar()
