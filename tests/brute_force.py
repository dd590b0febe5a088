"""Reference implementations in plain Python and dense NumPy, used to validate the Spark jobs."""

import hashlib
import itertools
import math
import re
import struct
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np

WORD = 0xFFFFFFFF


@cache
def bucket_of(term):
    data = term.encode()
    n_blocks = len(data) // 4
    state = 42
    for block in struct.unpack(f"<{n_blocks}I{len(data) % 4}b", data):
        block = block * 0xCC9E2D51 & WORD
        state ^= (block << 15 | block >> 17) * 0x1B873593 & WORD
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & WORD
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & WORD
    state = (state ^ state >> 13) * 0xC2B2AE35 & WORD
    return (state ^ state >> 16) % 2**20


def tokens(line):
    parts = line.split(" ")
    while line and parts and parts[-1] == "":
        parts.pop()
    return parts


def get_long_texts(rows, key, unicode=False):
    """Return rows with more than 50 words, deduplicated by key, with normalized text."""
    rows_by_key = {}
    for row in rows:
        words = (
            re.sub(
                r"[^\w \t-\r]", "", row["text"] or "", flags=0 if unicode else re.ASCII
            )
            .lower()
            .split()
        )
        if len(words) > 50:
            rows_by_key[row[key]] = row | {"text": " ".join(words)}
    return list(rows_by_key.values())


def draw(value, seed=42):
    return hashlib.md5(f"{seed}:{value}".encode()).hexdigest()


class DenseCorpus:
    """Dense term-count and TF-IDF matrices over the texts' hash buckets plus any ``extra_buckets``."""

    def __init__(self, texts, extra_buckets=()):
        self.texts = list(texts)
        self.occurrences = Counter(
            token for text in self.texts for token in tokens(text)
        )
        self.buckets = sorted({*map(bucket_of, self.occurrences), *extra_buckets})
        self.column = {bucket: column for column, bucket in enumerate(self.buckets)}
        self.counts = np.zeros((len(self.texts), len(self.buckets)))
        for row, text in enumerate(self.texts):
            for token in tokens(text):
                self.counts[row, self.column[bucket_of(token)]] += 1
        self.tfidf = self.counts * idf(self.counts)

    def draws(self, seed=42):
        return [draw(text, seed) for text in self.texts]

    def centroids(self, rows):
        """Convert centroid table rows to cluster ids and a dense matrix."""
        ids = sorted({row["cluster_id"] for row in rows})
        matrix = np.zeros((len(ids), len(self.buckets)))
        for row in rows:
            if row["weight"]:
                matrix[ids.index(row["cluster_id"]), self.column[row["bucket"]]] = row[
                    "weight"
                ]
        return ids, matrix

    def entries(self, ids, matrix):
        return [
            (ids[row], self.buckets[column], matrix[row, column])
            for row, column in zip(*np.nonzero(matrix))
        ]

    def top_terms(self, weights):
        by_frequency = sorted(
            self.occurrences, key=lambda term: (-self.occurrences[term], term.encode())
        )
        term_by_bucket = {bucket_of(term): term for term in reversed(by_frequency)}
        rounded = np.round(weights, 9)
        top_weights = sorted(set(rounded[rounded > 0]), reverse=True)[:10]
        return [
            term_by_bucket[self.buckets[np.flatnonzero(rounded == weight)[0]]]
            for weight in top_weights
        ]


def idf(counts):
    return np.log((len(counts) + 1) / (np.count_nonzero(counts, axis=0) + 1))


def different(points, sort_keys=None):
    """Return the distinct points, ordered by their smallest sort key."""
    order = range(len(points)) if sort_keys is None else np.argsort(sort_keys)
    first_row_by_hash = {}
    for row in order:
        first_row_by_hash.setdefault(
            hashlib.md5(np.round(points[row], 12) + 0.0).digest(), row
        )
    return points[list(first_row_by_hash.values())]


def sq_distances(points, centroids):
    return np.array(
        [np.square(centroids - point).sum(axis=1) for point in points]
    ).reshape(-1, len(centroids))


def nearest(points, centroids, cosine=False):
    """Return each point's nearest centroid and its squared distance or cosine similarity to it."""
    costs = (
        -points @ centroids.T / np.linalg.norm(centroids, axis=1)
        if cosine
        else sq_distances(points, centroids)
    )
    labels = (costs <= costs.min(axis=1, keepdims=True) + 1e-10).argmax(axis=1)
    return labels, np.abs(costs[np.arange(len(points)), labels])


@dataclass
class LloydIteration:
    centroids: np.ndarray
    labels: np.ndarray
    scores: np.ndarray

    @property
    def sizes(self):
        return np.bincount(self.labels, minlength=len(self.centroids))

    @property
    def errors(self):
        return np.bincount(self.labels, self.scores, len(self.centroids))

    @property
    def wsse(self):
        return self.scores.sum()


def run_lloyd(points, initial_centroids, iterations=20, cosine=False):
    """Run Lloyd's algorithm without early stopping and return the assignments of every iteration."""
    history = [
        LloydIteration(initial_centroids, *nearest(points, initial_centroids, cosine))
    ]
    for _ in range(iterations):
        prev = history[-1]
        updated = means(points, prev.labels, prev.centroids)
        history.append(
            prev
            if np.array_equal(updated, prev.centroids)
            else LloydIteration(updated, *nearest(points, updated, cosine))
        )
    return history


def run_lloyd_on_distinct(points, sort_keys, k=5, iterations=20):
    distinct_points = different(points, sort_keys)
    return run_lloyd(distinct_points, distinct_points[:k], iterations)


def means(points, labels, fallback):
    membership = labels == np.arange(len(fallback))[:, None]
    sizes = membership.sum(axis=1, keepdims=True)
    return np.where(sizes > 0, membership @ points / np.maximum(sizes, 1), fallback)


def compute_wsse(points, labels=None):
    labels = np.zeros(len(points), int) if labels is None else np.asarray(labels)
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def parse_numeric_vectors(rows, dims=32):
    """Return vector ids and a dense matrix, skipping malformed rows."""
    points = {}
    for row in rows:
        indices = list(range(dims)) if row["indices"] is None else row["indices"]
        weights = row["weights"]
        if (
            row["dims"] != dims
            or weights is None
            or len(indices) != len(weights)
            or None in indices + weights
        ):
            continue
        if all(map(math.isfinite, weights)) and indices == sorted(
            set(indices) & set(range(dims))
        ):
            points[row["vec_id"]] = np.zeros(dims)
            points[row["vec_id"]][indices] = weights
    return list(points), np.array(list(points.values()))


def compute_silhouettes(points, labels, squared):
    """Compute each point's silhouette coefficient from all pairwise distances."""
    gram = points @ points.T
    distances = np.round(
        np.maximum(gram.diagonal()[:, None] + gram.diagonal() - 2 * gram, 0), 9
    )
    distances = distances if squared else np.sqrt(distances)
    scores = np.zeros(len(points))
    for row, label in enumerate(labels):
        other_cluster_means = [
            distances[row, labels == other].mean() for other in set(labels) - {label}
        ]
        if other_cluster_means and (labels == label).sum() > 1:
            a = distances[row, labels == label].sum() / ((labels == label).sum() - 1)
            b = min(other_cluster_means)
            scores[row] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def daily_kmeans(changes, initial_rows):
    """Return ``(cluster_id, bucket, weight, mass)`` after one k-means update per day that received changes."""
    corpus = DenseCorpus(
        (change["text"] for change in changes), [row["bucket"] for row in initial_rows]
    )
    days = np.array([change["received_at"].date() for change in changes])
    ids, centroids = corpus.centroids(initial_rows)
    masses = np.ones(len(ids))
    for day in sorted(set(days)):
        points = corpus.counts[days == day]
        membership = nearest(points, centroids)[0] == np.arange(len(ids))[:, None]
        totals = masses[:, None] / 2 * centroids + membership @ points
        masses = masses / 2 + membership.sum(axis=1)
        centroids = totals / masses[:, None]
    return [
        (*entry, masses[ids.index(entry[0])])
        for entry in corpus.entries(ids, centroids)
    ]


def coherence(terms, texts):
    token_sets = [set(tokens(text)) for text in texts]
    scores = []
    for pair in itertools.combinations(set(terms), 2):
        p_x, p_y, p_xy = (
            sum(set(subset) <= doc for doc in token_sets) / len(token_sets)
            for subset in (pair[:1], pair[1:], pair)
        )
        scores.append(
            {0: -1.0, 1: 0.0}[p_xy]
            if p_xy in (0, 1)
            else math.log(p_xy / (p_x * p_y)) / -math.log(p_xy)
        )
    return sum(scores) / len(scores) if scores else None


def mean_log_probability(counts, probabilities):
    """Return the mean log-probability over all token occurrences, given each line's bucket probabilities."""
    nonzero = counts > 0
    return (
        counts[nonzero]
        @ np.log(np.broadcast_to(probabilities, counts.shape)[nonzero])
        / counts.sum()
    )


def fit_topic_proportions(counts, topics, iterations=2000):
    """Estimate the maximum-likelihood topic proportions of one line using EM."""
    proportions = np.full(len(topics), 1 / len(topics))
    nonzero = counts > 0
    weights = counts[nonzero] / max(counts.sum(), 1)
    topics = topics[:, nonzero]
    for _ in range(iterations * nonzero.any()):
        proportions *= topics @ (weights / (proportions @ topics))
    return proportions
