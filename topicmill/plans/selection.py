"""Model selection: compare Lloyd runs across iterations, cluster counts, initializations, weightings and folds."""

import functools
import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    conv,
    count,
    desc,
    inline,
    lit,
    md5,
    min_by,
    posexplode_outer,
    struct,
    substring,
    try_divide,
    when,
)

from topicmill.functions.linalg import EUCLIDEAN
from topicmill.functions.text import DEFAULT_SEED, random_sort_key
from topicmill.functions.vectors import VECTOR_COLUMNS, VectorSource
from topicmill.operators.agreement import with_adjusted_rand
from topicmill.operators.centroids import Centroids
from topicmill.operators.coherence import with_coherence, with_shared_terms
from topicmill.operators.features import (
    IdfModel,
    document_frequencies,
    hashed_counts,
    with_buckets,
)
from topicmill.operators.lloyd import Lloyd
from topicmill.operators.relational import create_local_df
from topicmill.operators.report import flatten_report, zero_if_negligible
from topicmill.operators.seeding import (
    TooFewVectors,
    sample_initial_centroids,
    sample_centroids_per_view,
    sample_centroids_up_to,
)
from topicmill.operators.vectors import distinct_vectors, summarize_copies
from topicmill.operators.views import View
from topicmill.plans.clustering import Corpus, Mode, Run
from topicmill.plans.models import TopicModel
from topicmill.runtime import cached, materialize

# Restarts whose WSSE is within this relative tolerance are treated as tied.
WSSE_TOLERANCE = 1e-9


def convergence_trace(lines: DataFrame, config: Run) -> DataFrame:
    """Return ``(round_no, wsse, moved, sizes)`` for every assignment step, including those after convergence."""
    with Corpus(lines) as corpus:
        history = corpus.fit_lloyd(config, count_moves=True).history
    steps = (
        history[min(round_no, len(history) - 1)]
        for round_no in range(config.iterations + 1)
    )
    rows = [
        (round_no, step.wsse, step.moved, step.sizes)
        for round_no, step in enumerate(steps)
    ]
    return create_local_df(
        lines.sparkSession,
        rows,
        "round_no int, wsse double, moved bigint, sizes array<bigint>",
    )


def elbow_curve(
    lines: DataFrame, mode: Mode, cluster_counts: Sequence[int], iterations: int
) -> DataFrame:
    """Return ``(k, wsse, smallest, largest)`` for each cluster count that the corpus has enough vectors for."""
    with Corpus(lines) as corpus:
        members = corpus.members(mode)
        sampled = sample_centroids_up_to(members, col("draw"), max(cluster_counts))
        feasible_ks = [k for k in cluster_counts if k <= len(sampled)]
        initial_centroids = [
            Centroids.from_table(sampled.table().filter(col("cluster_id") <= k))
            for k in feasible_ks
        ]
        runs = Lloyd(iterations).fit_many(
            members, initial_centroids, corpus.buckets(mode)
        )
    for run in runs:
        run.centroids.discard()
    rows = [
        (k, run.last.wsse, min(run.last.sizes), max(run.last.sizes))
        for k, run in zip(feasible_ks, runs)
    ]
    return create_local_df(
        lines.sparkSession, rows, "k int, wsse double, smallest bigint, largest bigint"
    )


def compare_restarts(
    lines: DataFrame, config: Run, seeds: Sequence[int]
) -> tuple[DataFrame, Centroids]:
    """Run once per seed. Returns ``(run_seed, wsse, sizes, is_best)`` and the centroids of the best run."""
    sort_keys = (
        F.min(random_sort_key(col("text"), seed)).alias(f"draw_{index}")
        for index, seed in enumerate(seeds)
    )
    corpus = Corpus(lines)
    with cached(
        distinct_vectors(corpus.features(config.mode).transform(lines), *sort_keys)
    ) as members:
        initial_centroids = [
            sample_initial_centroids(members, col(f"draw_{index}"), config.k)
            for index in range(len(seeds))
        ]
        runs = dict(
            zip(
                seeds,
                Lloyd(config.iterations).fit_many(
                    members, initial_centroids, corpus.buckets(config.mode)
                ),
            )
        )
    wsse_threshold = min(clustering.last.wsse for clustering in runs.values()) * (
        1 + WSSE_TOLERANCE
    )
    best_seed = min(
        seed
        for seed, clustering in runs.items()
        if clustering.last.wsse <= wsse_threshold
    )
    for seed in runs.keys() - {best_seed}:
        runs[seed].centroids.discard()
    rows = [
        (seed, clustering.last.wsse, clustering.last.sizes, seed == best_seed)
        for seed, clustering in runs.items()
    ]
    summary = create_local_df(
        lines.sparkSession,
        rows,
        "run_seed int, wsse double, sizes array<bigint>, is_best boolean",
    )
    return summary, runs[best_seed].centroids


def compare_weightings(lines: DataFrame, k: int, iterations: int) -> DataFrame:
    """Cross-tabulate all lines by their word-count and TF-IDF clusters, with the adjusted Rand index."""
    labelled = lines
    cluster_cols = {
        Mode.LLOYD_COUNTS: "counts_cluster",
        Mode.LLOYD_TFIDF: "tfidf_cluster",
    }
    idf = IdfModel.fit(with_buckets(lines))
    for mode, col_name in cluster_cols.items():
        model = _fit_lloyd_model(lines, Run(mode, k, iterations), idf)
        labelled = model.predict(labelled).withColumnRenamed("cluster_id", col_name)
    contingency_table = labelled.groupBy(*cluster_cols.values()).agg(
        count("*").alias("n_lines")
    )
    return with_adjusted_rand(contingency_table, *cluster_cols.values(), "n_lines")


def compare_coherence(lines: DataFrame, configs: Sequence[Run]) -> DataFrame:
    """Compare modes by topic coherence (term co-occurrence), since their errors are not comparable.

    Returns ``(run_mode, cluster_id, size, terms, coherence, shared_terms, mode_coherence)``, where
    ``mode_coherence`` is the mode's mean coherence, weighted by cluster size.
    """
    with Corpus(lines) as corpus:
        # If any run needs IDF, fit it first so that all runs can reuse its buckets.
        for config in configs:
            corpus.features(config.mode)
        reports = {
            config.mode.value: flatten_report(corpus.report(config)).collect()
            for config in configs
        }
    rows = [
        (mode, row.id, row["size"], row.terms)
        for mode, report in reports.items()
        for row in report
    ]
    schema = "run_mode string, cluster_id bigint, size bigint, terms array<string>"
    topics = create_local_df(lines.sparkSession, rows, schema)
    sum_exprs = ("coherence * size", "nvl2(coherence, size, 0)")
    weighted_mean = try_divide(
        *(
            F.sum(F.expr(expr)).over(Window.partitionBy("run_mode"))
            for expr in sum_exprs
        )
    )
    return with_shared_terms(with_coherence(topics, lines), "run_mode").withColumn(
        "mode_coherence", weighted_mean
    )


def split_largest(lines: DataFrame, config: Run) -> DataFrame:
    """Cluster the lines, then recluster the largest cluster as a separate corpus.

    ``text`` is replaced by ``cluster_id`` and ``sub_id``. ``sub_id`` is null outside the largest
    cluster, and null for all rows if that cluster has too few distinct vectors.
    """
    with cached(
        _fit_lloyd_model(lines, config)
        .predict(lines)
        .select(*lines.columns, "cluster_id")
    ) as labelled:
        largest_id = (
            labelled.groupBy("cluster_id")
            .count()
            .orderBy(desc("count"), "cluster_id")
            .first()
            .cluster_id
        )
        largest_cluster = labelled.filter(col("cluster_id") == largest_id)
        unsplit = labelled.withColumn("sub_id", lit(None).cast("bigint")).drop("text")
        try:
            reclustered = _fit_lloyd_model(largest_cluster, config).predict(
                largest_cluster
            )
        except TooFewVectors:
            return materialize(unsplit)
        split = reclustered.withColumns(
            {"cluster_id": lit(largest_id), "sub_id": col("cluster_id")}
        )
        return materialize(
            unsplit.filter(col("cluster_id") != largest_id).union(
                split.select(*unsplit.columns)
            )
        )


def cross_validate(lines: DataFrame, config: Run, num_folds: int) -> DataFrame:
    """Fit one model per held-out fold, score all lines, and match its clusters to those of the full model.

    Identical texts share a fold. For each ``fold`` and ``cluster_id``, returns the train and test size
    and error, plus the full model's best-overlapping cluster as ``matched_id`` and ``jaccard``.
    A stable topic appears in every fold with a high Jaccard similarity.

    Lines are tokenized once and their counts shuffled once. A single aggregation provides the IDF for all
    models, which are then trained in shared scans, each on its own view of the counts.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")
    spark = lines.sparkSession
    fold_id = (
        conv(substring(md5("text"), 1, 8), 16, 10).cast("bigint") % num_folds
    ).alias("own")
    metrics = {
        "train_size": "count_if(own != fold)",
        "train_error": "sum(if(own != fold, sq_dist, 0))",
        "test_size": "count_if(own = fold)",
        "test_error": "sum(if(own = fold, sq_dist, 0))",
    }
    sort_key = random_sort_key(col("text"), DEFAULT_SEED).alias("draw")
    with cached(
        hashed_counts(lines).select(fold_id, sort_key, *VECTOR_COLUMNS)
    ) as counts:
        # The extra fold is empty, so its model is trained on the full corpus.
        *fold_preds, full_pred = _out_of_fold_assignments(num_folds + 1, counts, config)
        labelled = counts.select(
            "own",
            full_pred["cluster_id"].alias("matched_id"),
            array(*fold_preds).alias("by_fold"),
        )
        predictions = labelled.select(
            "*", posexplode_outer("by_fold").alias("fold", "found")
        ).select("*", "found.*")
        crosstab = predictions.groupBy("fold", "cluster_id", "matched_id")
        crosstab = materialize(
            crosstab.agg(*(F.expr(expr).alias(name) for name, expr in metrics.items()))
        )

    overlap = col("train_size") + col("test_size")
    union_size = (
        sum(
            F.sum(overlap).over(Window.partitionBy("fold", key))
            for key in ("cluster_id", "matched_id")
        )
        - overlap
    )
    clusters = crosstab.withColumn("jaccard", overlap / union_size).groupBy(
        "fold", "cluster_id"
    )
    matched = clusters.agg(
        *(F.sum(name).alias(name) for name in metrics),
        min_by("matched_id", struct(-col("jaccard"), "matched_id")).alias("matched_id"),
        F.max("jaccard").alias("jaccard"),
    )
    all_keys = create_local_df(
        spark,
        itertools.product(range(num_folds), range(1, config.k + 1)),
        "fold int, cluster_id bigint",
    )
    filled = all_keys.join(matched, ["fold", "cluster_id"], "left")
    filled = filled.fillna(
        {"matched_id": crosstab.agg(F.min("matched_id")).first()[0]}
    ).fillna(0)
    return filled.withColumns(
        {name: zero_if_negligible(name) for name in ("train_error", "test_error")}
    )


def _out_of_fold_assignments(
    num_folds: int, counts: DataFrame, config: Run
) -> list[Column]:
    """Return one assignment column over ``counts`` per fold, using weights and centroids fitted on the other folds."""
    idfs, buckets, stored_source = [None] * num_folds, None, VectorSource.stored()
    if config.mode.uses_idf:
        frequencies = materialize(document_frequencies(counts, "own"))
        train_frequencies = (
            frequencies.filter(col("own") != fold).groupBy("bucket")
            for fold in range(num_folds)
        )
        idfs = [
            IdfModel.from_table(grouped.agg(F.sum("df").alias("df")))
            for grouped in train_frequencies
        ]
        buckets = functools.reduce(np.union1d, (idf.buckets for idf in idfs))
    views = [
        View(array_contains("fitted_in", fold), idf) for fold, idf in enumerate(idfs)
    ]
    with cached(
        counts.dropDuplicates(["draw"]).join(
            _select_fold_representatives(counts, idfs), "draw"
        )
    ) as members:
        runs = Lloyd(config.iterations).fit_many(
            members, sample_centroids_per_view(members, views, config.k), buckets, views
        )
    sources = (
        idf.weighing(counts.sparkSession, stored_source) if idf else stored_source
        for idf in idfs
    )
    return [
        clustering.centroids.plan.nearest(source, EUCLIDEAN)
        for source, clustering in zip(sources, runs)
    ]


def _select_fold_representatives(
    counts: DataFrame, idfs: Sequence[IdfModel | None]
) -> DataFrame:
    """Return ``(draw, fitted_in)``: the folds whose training set keeps a text after deduplicating vectors.

    Vector equality depends only on which buckets have zero weight, so folds with the same zero-weight
    buckets (usually all of them) share one aggregation.
    """
    fold_groups, tables = defaultdict(list), []
    for fold, idf in enumerate(idfs):
        fold_groups[tuple(idf.weightless_buckets) if idf else ()].append(fold)
    for zero_weight_buckets, folds in fold_groups.items():
        min_sort_keys = (
            F.min(when(col("own") != fold, col("draw"))).alias("draw") for fold in folds
        )
        first_per_fold = array(
            *(
                struct(lit(fold).alias("fold"), key)
                for fold, key in zip(folds, min_sort_keys)
            )
        )
        vectors = idfs[folds[0]].transform(counts) if zero_weight_buckets else counts
        tables.append(
            summarize_copies(vectors, first_per_fold.alias("firsts")).select(
                inline("firsts")
            )
        )
    representatives = functools.reduce(DataFrame.union, tables).filter(
        col("draw").isNotNull()
    )
    return representatives.groupBy("draw").agg(collect_set("fold").alias("fitted_in"))


def _fit_lloyd_model(
    lines: DataFrame, config: Run, idf: IdfModel | None = None
) -> TopicModel:
    with Corpus(lines, idf=idf) as corpus:
        return TopicModel(
            corpus.features(config.mode), corpus.fit_lloyd(config).centroids
        )
