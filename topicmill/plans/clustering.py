"""Cluster a text corpus in one of four modes and build the cluster report."""

from contextlib import ExitStack
from dataclasses import dataclass
from enum import Enum

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, nvl, struct

from topicmill.functions.text import DEFAULT_SEED, NUM_FEATURES, random_sort_key
from topicmill.functions.vectors import VECTOR_COLUMNS, entries
from topicmill.operators.centroids import Centroids
from topicmill.operators.estimators import fit_bisecting, fit_kmeans
from topicmill.operators.features import IdfModel, TextFeatures, hashed_counts
from topicmill.operators.groups import lloyd_by_group, tfidf_by_group
from topicmill.operators.lloyd import Clustering, Lloyd
from topicmill.operators.report import nest_report, totals_and_sums
from topicmill.operators.seeding import sample_initial_centroids, deduplicate_candidates
from topicmill.operators.terms import top_terms
from topicmill.runtime import cached, materialize
from topicmill.sources.reports import read_report, write_report
from topicmill.sources.text_files import read_lines


class Mode(Enum):
    """Clustering mode. The Lloyd modes deduplicate vectors; the other two use every line."""

    LLOYD_COUNTS = "W"
    LLOYD_TFIDF = "T"
    KMEANS = "K"
    BISECTING = "B"

    @property
    def is_lloyd(self) -> bool:
        return self in (Mode.LLOYD_COUNTS, Mode.LLOYD_TFIDF)

    @property
    def uses_idf(self) -> bool:
        return self is not Mode.LLOYD_COUNTS

    @property
    def min_iterations(self) -> int:
        return 0 if self.is_lloyd else 1

    @property
    def algorithm(self) -> str:
        """The algorithm name shown in the report."""
        return "Bisecting K-Means" if self is Mode.BISECTING else "K-Means"


@dataclass(frozen=True)
class Run:
    """Parameters of a clustering run, validated on construction."""

    mode: Mode
    k: int
    iterations: int

    def __post_init__(self):
        for name, value, minimum in (
            ("clusters", self.k, 1),
            ("iterations", self.iterations, self.mode.min_iterations),
        ):
            if type(value) is not int or value < minimum:
                raise ValueError(
                    f"the number of {name} must be a whole number of at least {minimum}, not {value!r}"
                )


class Corpus(ExitStack):
    """A corpus of lines to cluster. Inside a ``with`` block, vectors are cached and shared across runs.

    Pass an ``idf`` model already fitted on the same lines to avoid refitting it.
    """

    def __init__(
        self,
        lines: DataFrame,
        seed: int = DEFAULT_SEED,
        num_features: int = NUM_FEATURES,
        idf: IdfModel | None = None,
    ):
        super().__init__()
        self.lines = lines
        self.seed = seed
        self.num_features = num_features
        self._features = {False: TextFeatures(num_features)}
        if idf:
            self._features[True] = TextFeatures(num_features, idf)
        self._members = {}

    def features(self, mode: Mode) -> TextFeatures:
        """Return the feature extractor for ``mode``, fitting it on first use if needed."""
        if mode.uses_idf not in self._features:
            self._features[mode.uses_idf] = TextFeatures.tfidf(
                self.lines, self.num_features
            )
        return self._features[mode.uses_idf]

    def members(self, mode: Mode) -> DataFrame:
        """Return the cached input vectors for ``mode``."""
        cache_key = (mode.uses_idf, mode.is_lloyd)
        if cache_key not in self._members:
            vectors = self.features(mode).transform(self.lines)
            sort_key = random_sort_key(col("text"), self.seed)
            members = (
                deduplicate_candidates(vectors, sort_key)
                if mode.is_lloyd
                else vectors.select(*VECTOR_COLUMNS)
            )
            self._members[cache_key] = self.enter_context(cached(members))
        return self._members[cache_key]

    def buckets(self, mode: Mode) -> np.ndarray | None:
        """Return the hash buckets used by the mode's vectors, or None if no document frequencies are available."""
        if mode.uses_idf:
            return self.features(mode).idf.weighted_buckets
        return self._features[True].idf.buckets if True in self._features else None

    def start(self, config: Run) -> Centroids:
        """Sample initial centroids for a Lloyd run. Raises ``TooFewVectors`` with fewer than k vectors."""
        return sample_initial_centroids(
            self.members(config.mode), col("draw"), config.k
        )

    def fit_lloyd(self, config: Run, count_moves: bool = False) -> Clustering:
        lloyd = Lloyd(config.iterations, count_moves=count_moves)
        return lloyd.fit(
            self.members(config.mode), self.start(config), self.buckets(config.mode)
        )

    def report(self, config: Run) -> DataFrame:
        """Cluster the lines and return the nested report.

        Top terms come from the centroids in the Lloyd modes, and from per-cluster vector sums otherwise.
        """
        if config.mode.is_lloyd:
            clustering = self.fit_lloyd(config)
            model = clustering.centroids
            totals = clustering.totals()
            term_weights = model.entries()
        else:
            members = self.members(config.mode)
            fit = fit_kmeans if config.mode is Mode.KMEANS else fit_bisecting
            model = fit(
                members,
                config.k,
                config.iterations,
                self.seed,
                buckets=self.buckets(config.mode),
            )
            totals, term_weights = totals_and_sums(
                model.assign(members), materialize(model.ids())
            )
        terms = top_terms(term_weights, self.lines, num_features=self.num_features)
        model.discard()
        return nest_report(config.mode.algorithm, totals, terms)


def cluster_files(
    spark: SparkSession,
    input_path: str,
    mode: str,
    k: int,
    iterations: int,
    output_path: str,
    seed: int = DEFAULT_SEED,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Cluster text files with one document per line, write the JSON report and return it as read back.

    ``mode`` is W, T, K or B. Invalid arguments raise ``ValueError`` before any data is read.
    """
    config = Run(Mode(mode), k, iterations)
    with Corpus(read_lines(spark, input_path), seed, num_features) as corpus:
        write_report(corpus.report(config), output_path)
    return read_report(spark, output_path)


def cluster_each_group(
    lines: DataFrame,
    group_col: str,
    key_col: str,
    k: int,
    iterations: int,
    unit_length: bool = False,
) -> DataFrame:
    """Cluster each group as a separate corpus in mode T, sampling initial centroids by the unique ``key_col``.

    Returns ``(group_col, cluster_id, size, error, buckets, weights)``.
    """
    keyed_counts = hashed_counts(lines).select(
        group_col, random_sort_key(col(key_col)).alias("draw"), *VECTOR_COLUMNS
    )
    with cached(keyed_counts) as counts:
        tfidf = tfidf_by_group(counts, group_col, "draw", unit_length=unit_length)
        with cached(
            tfidf.groupBy(group_col, *VECTOR_COLUMNS).agg(F.min("draw").alias("draw"))
        ) as members:
            return lloyd_by_group(members, group_col, k, iterations)


def report_each_group(
    lines: DataFrame, group_col: str, key_col: str, k: int, iterations: int
) -> DataFrame:
    """Return ``(group_col, cluster_id, size, error, terms)``, with terms from each group's own vocabulary.

    Vectors are normalized to unit length; otherwise the longest texts would form singleton clusters.
    """
    clusters = cluster_each_group(
        lines, group_col, key_col, k, iterations, unit_length=True
    )
    clusters = clusters.withColumn("topic", struct(group_col, "cluster_id"))
    terms = top_terms(
        clusters.select("topic", entries()), lines, by="topic", within=[group_col]
    )
    with_terms = clusters.join(terms, "topic", "left")
    return with_terms.select(
        group_col, "cluster_id", "size", "error", nvl("terms", array()).alias("terms")
    )
