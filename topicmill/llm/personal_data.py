"""Detect and redact personal data (PII) with a span classifier trained by weak supervision.

Pattern, gazetteer and context labelers vote on candidate spans. Expectation-maximization estimates each
labeler's accuracy from their agreement over the whole corpus, without any manual labels. The resulting
soft labels train a logistic classifier that also uses each span's shape and neighbouring words.
"""

import itertools
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, xxhash64

from topicmill.functions.batches import to_list_array
from topicmill.llm.execution import (
    annotate,
    map_batches,
    share,
    materialize,
    iter_text_slices,
    unique_column_name,
)
from topicmill.llm.gazetteers import Gazetteers
from topicmill.llm.model_files import save_model, load_model_values
from topicmill.llm.span_labelers import (
    KINDS,
    LABELERS,
    NEGATIVE_VOTE_PRIOR,
    Candidate,
    find_candidates,
)
from topicmill.operators.relational import create_local_df

SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, base: boolean, probability: double>>"

# Prior strength: each labeler starts with this pseudo-count of votes at its prior accuracy.
_PRIOR_VOTES = 50
# Prior probability that a broad detector's candidate is personal data when all labelers abstain.
_UNSUPPORTED = 0.2
_FEATURE_BUCKETS, _FEATURES_PER_SPAN = 1 << 18, 5
_SPANS_PER_BATCH = 10_000


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _labeler_names() -> list[str]:
    return [labeler.__name__ for labeler in LABELERS]


def _features(span: Candidate) -> list[int]:
    """Return a span's hashed features, namespaced by kind so that a common kind can't bias a rare one.

    Shape is uninformative for a broad detector's spans, so those use their words and left context instead.
    """
    left = span.before.lower().split()
    words = span.value.lower().split()
    if span.detector.broad:
        features = {
            "first": words[0],
            "last": words[-1],
            "all": words,
            "previous": left[-1:],
            "phrase": left[-2:],
        }
    else:
        features = {
            "any": "",
            "shape": re.sub(r"\d+", "9", re.sub(r"[^\W\d]+", "a", span.value)),
            "size": len(span.value).bit_length(),
            "left": left[-1:],
            "right": span.after.lower().split()[:1],
        }
    return [
        zlib.crc32(f"{span.detector.kind}{feature}".encode()) % _FEATURE_BUCKETS
        for feature in features.items()
    ]


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


class _Evidence(NamedTuple):
    """Classifier inputs for a batch of candidates, one row per candidate."""

    votes: np.ndarray
    features: np.ndarray
    is_broad: np.ndarray

    @classmethod
    def of(cls, spans: Sequence[Candidate], gazetteers: Gazetteers) -> "_Evidence":
        votes = np.array(
            [[labeler(span, gazetteers) for labeler in LABELERS] for span in spans],
            np.int8,
        )
        return cls(
            votes,
            np.array(list(map(_features, spans))),
            np.array([span.detector.broad for span in spans]),
        )

    @property
    def slots(self) -> np.ndarray:
        """Weight indices. Each feature has one weight for correcting votes and another for when all abstain."""
        return self.features + _FEATURE_BUCKETS * self.votes.any(1, keepdims=True)

    @property
    def offsets(self) -> np.ndarray:
        """Prior log odds, before any weights are applied."""
        return _log_odds(_UNSUPPORTED) * (self.is_broad & ~self.votes.any(1))


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    bounds: Sequence = (0.5, 0.99),
    iterations: int = 200,
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their counts.

    Assumes independent labeler errors and a uniform class prior.
    """
    accuracies = prior
    for _ in range(iterations):
        posterior = _sigmoid(votes @ _log_odds(accuracies))
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        accuracies = np.clip(
            (correct + _PRIOR_VOTES * prior) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *bounds,
        )
    return accuracies


def _estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate accuracies for labelers that can vote positive, then hold them fixed to fit negative-only labelers.

    The first stage skips candidates that a negative-only labeler voted on. Those votes flag only false
    candidates, so including them would penalize any labeler whose true spans get no second vote.
    """
    prior, *bounds = np.array(list(LABELERS.values())).T
    is_negative_only = np.array(
        [labeler_prior == NEGATIVE_VOTE_PRIOR for labeler_prior in LABELERS.values()]
    )
    initial_accuracies = estimate_accuracies(
        votes, counts * ~votes[:, is_negative_only].any(1), prior, bounds
    )
    return estimate_accuracies(
        votes, counts, prior, np.where(is_negative_only, bounds, initial_accuracies)
    )


def _draw_stratified_sample(
    candidates: DataFrame, vote_counts: pa.Table, size: int
) -> _Evidence:
    """Sample up to ``size`` candidates with an equal quota per vote pattern, so rare patterns are kept in full."""
    fractions, remaining = [], size
    for i, row in enumerate(vote_counts.sort_by("different").to_pylist()):
        fractions.append(
            (
                row["votes"],
                min(remaining / (len(vote_counts) - i) / row["different"], 1.0),
            )
        )
        remaining -= fractions[-1][1] * row["different"]
    fractions = broadcast(
        create_local_df(
            candidates.sparkSession, fractions, "votes array<tinyint>, share double"
        )
    )
    unit_hash = xxhash64("votes", "features") / 2.0**64 + 0.5
    sample = (
        candidates.join(fractions, "votes")
        .filter(unit_hash <= col("share"))
        .orderBy(unit_hash / col("share"))
    )
    votes, features, is_broad = (
        sample.limit(size).select("votes", "features", "broad").toArrow().columns
    )
    return _Evidence(
        _to_matrix(votes, len(LABELERS)),
        _to_matrix(features, _FEATURES_PER_SPAN),
        is_broad.to_numpy(),
    )


def _train(
    sample: _Evidence, labels: np.ndarray, prior: np.ndarray, steps: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Fit vote and feature weights by logistic regression on soft labels, regularizing vote weights toward ``prior``.

    Each span is also included with its votes masked, so the classifier generalizes beyond the
    labelers. Each weight's step is scaled by a bound on the curvature, so no learning rate is needed.
    """
    augmented = _Evidence(
        *map(
            np.concatenate,
            zip(sample, sample._replace(votes=np.zeros_like(sample.votes))),
        )
    )
    votes = augmented.votes.astype(float)
    slots = augmented.slots
    offsets = augmented.offsets
    labels = np.tile(labels, 2)
    vote_weights = prior.copy()
    feature_weights = np.zeros(2 * _FEATURE_BUCKETS)
    unique_slots, slot_indices = np.unique(slots, return_inverse=True)
    weights = np.zeros(len(unique_slots))
    num_active = np.abs(votes).sum(1) + _FEATURES_PER_SPAN

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            slot_indices.ravel(),
            np.repeat(values, _FEATURES_PER_SPAN),
            len(unique_slots),
        )

    vote_curvature = num_active @ np.abs(votes) / 4 + 1
    feature_curvature = sum_by_feature(num_active) / 4 + 1
    for _ in range(steps):
        errors = (
            _sigmoid(offsets + votes @ vote_weights + weights[slot_indices].sum(1))
            - labels
        )
        vote_weights -= (errors @ votes + vote_weights - prior) / vote_curvature
        weights -= (sum_by_feature(errors) + weights) / feature_curvature
    feature_weights[unique_slots] = weights
    return vote_weights, feature_weights


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic classifier over labeler votes and span features, with its gazetteers and labeler accuracies."""

    gazetteers: Gazetteers
    accuracies: dict[str, float]
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        gazetteers: Gazetteers | None = None,
        training_spans: int = 50_000,
    ) -> "SpanClassifier":
        """Fit on unlabelled texts, falling back to the labelers' prior accuracies if there are no candidates.

        Accuracies are estimated from the votes on all candidates in the corpus. The classifier is fitted on
        at most ``training_spans`` distinct candidates, sampled by hash.
        """
        gazetteers = gazetteers or Gazetteers()
        shared_gazetteers = share(docs.sparkSession, gazetteers)

        def extract_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            spans = (
                span
                for batch in iter_text_slices(batches)
                for span in find_candidates(batch["text"])
            )
            for span_batch in itertools.batched(spans, _SPANS_PER_BATCH):
                *matrices, is_broad = _Evidence.of(span_batch, shared_gazetteers.value)
                yield *(
                    to_list_array(matrix.ravel(), np.full(*matrix.shape))
                    for matrix in matrices
                ), is_broad

        texts = docs.select(col("text").cast("string"))
        evidence = map_batches(
            texts,
            extract_evidence,
            "votes array<tinyint>, features array<int>, broad boolean",
        )
        candidates = materialize(
            evidence.groupBy(evidence.columns).count(), "candidates"
        )
        # The collected result is bounded: there are at most 3 ** len(LABELERS) vote patterns.
        counts = candidates.groupBy("votes").agg(
            F.sum("count").alias("count"), count("*").alias("different")
        )
        counts = counts.toArrow()
        accuracies = _estimate_labeler_accuracies(
            _to_matrix(counts["votes"], len(LABELERS)), counts["count"].to_numpy()
        )

        sample = _draw_stratified_sample(candidates, counts, training_spans)
        labels = _sigmoid(sample.offsets + sample.votes @ _log_odds(accuracies))
        weights = _train(
            sample,
            labels,
            _log_odds(np.array([spec.prior for spec in LABELERS.values()])),
        )
        return cls(
            gazetteers, dict(zip(_labeler_names(), accuracies.tolist())), *weights
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder. Gazetteers and hashed features are stored, but no span text."""
        slots = np.flatnonzero(self.feature_weights)
        tables = {
            "features": spark.createDataFrame(
                pa.table({"slot": slots, "weight": self.feature_weights[slots]})
            ),
            "gazetteers": self.gazetteers.to_frame(spark),
        }
        metadata = {
            "accuracies": self.accuracies,
            "vote_weights": self.vote_weights.tolist(),
        }
        save_model(spark, folder, type(self).__name__, metadata, **tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SpanClassifier":
        """Read a model that ``save`` wrote. One that was trained with other labelers is refused."""
        metadata = load_model_values(spark, folder, cls.__name__)
        if list(metadata["accuracies"]) != _labeler_names():
            raise ValueError(f"the model in {folder} was trained with other labelers")
        features = spark.read.parquet(f"{folder}/features").toArrow()
        weights = np.zeros(2 * _FEATURE_BUCKETS)
        weights[features["slot"].to_numpy()] = features["weight"].to_numpy()
        gazetteers = Gazetteers.empty().extended(
            spark.read.parquet(f"{folder}/gazetteers")
        )
        return cls(
            gazetteers,
            metadata["accuracies"],
            np.array(metadata["vote_weights"]),
            weights,
        )

    def _spans(self, texts: pa.Array, threshold: float) -> list[list[tuple]]:
        by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for span_batch in itertools.batched(find_candidates(texts), _SPANS_PER_BATCH):
            evidence = _Evidence.of(span_batch, self.gazetteers)
            logits = (
                evidence.offsets
                + evidence.votes @ self.vote_weights
                + self.feature_weights[evidence.slots].sum(1)
            )
            for span, probability in zip(span_batch, _sigmoid(logits).tolist()):
                if span.detector.base or probability > threshold:
                    by_row[span.row].append(
                        (
                            span.detector.kind,
                            span.start,
                            span.end,
                            span.detector.base,
                            probability,
                        )
                    )
        return [
            sorted(
                _drop_nested_spans(spans),
                key=lambda span: (span[1], KINDS.index(span[0])),
            )
            for spans in by_row
        ]

    def find(self, docs: DataFrame, threshold: float = 0.6) -> DataFrame:
        """Add the ``spans`` detected in each full text, as half-open code point ranges ordered by start and kind.

        Well-formed emails, IPv4 addresses, card numbers and international phone numbers are ``base`` spans
        and are always included. Other candidates are included if their ``probability`` exceeds ``threshold``
        and no other span contains them. Null and empty texts have no spans, runtime is linear in text length,
        duplicate rows get identical results, and empty input gives empty output.
        """
        shared_model = share(docs.sparkSession, self)
        return annotate(
            docs,
            lambda texts: [shared_model.value._spans(texts, threshold)],
            SPANS_SCHEMA,
        )

    def redact(self, docs: DataFrame, threshold: float = 0.6) -> DataFrame:
        """Replace the spans from ``find`` in ``text`` with tags such as ``<EMAIL>``; overlapping spans share one tag.

        Texts without spans, including nulls, and all other columns are unchanged.
        """
        shared_model = share(docs.sparkSession, self)
        redacted_col = unique_column_name("redacted", docs)

        def redact_batch(texts: pa.Array) -> list:
            spans_by_row = shared_model.value._spans(texts, threshold)
            return [
                [
                    _tag_spans(text.as_py(), spans) if spans else None
                    for text, spans in zip(texts, spans_by_row)
                ]
            ]

        annotated = annotate(docs, redact_batch, f"{redacted_col} string")
        return annotated.withColumn("text", coalesce(redacted_col, "text")).drop(
            redacted_col
        )


def _drop_nested_spans(spans: list[tuple]) -> Iterator[tuple]:
    """Drop non-base spans that are contained in another span."""
    max_end = 0
    for span in sorted(spans, key=lambda span: (span[1], -span[2], not span[3])):
        _, _, end, is_base, _ = span
        if is_base or end > max_end:
            yield span
        max_end = max(max_end, end)


def _tag_spans(text: str, spans: list[tuple]) -> str:
    parts, max_end = [], 0
    for kind, start, end, *_ in spans:
        if start >= max_end:
            parts += [text[max_end:start], f"<{kind.upper()}>"]
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]
