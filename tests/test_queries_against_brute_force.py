"""Compare the iterative, fitted and approximate queries with dense NumPy reference implementations."""

import hashlib
import json
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force as brute
from tests.support import assert_same_rows, read_rows, read_text_files, collect_rows
from topicmill.queries import lloyd, quality, reviews, streams


class ReferenceTables:
    """Input tables from one data directory, loaded as dense matrices for computing expected results."""

    def __init__(self, data_dir):
        lines = read_rows(data_dir, "corpus_lines")
        centroid_rows = read_rows(data_dir, "start_centroids")
        self.start_rows = centroid_rows
        self.start_buckets = [row["bucket"] for row in centroid_rows]
        self.line_ids = [row["line_id"] for row in lines]
        self.corpus = brute.DenseCorpus(
            (row["text"] for row in lines), self.start_buckets
        )
        self.start_ids, self.start = self.corpus.centroids(centroid_rows)
        self.reviews = brute.get_long_texts(read_rows(data_dir, "reviews"), "review_id")
        self.vec_ids, self.points = brute.parse_numeric_vectors(
            read_rows(data_dir, "doc_vectors")
        )
        self.by_counts = brute.run_lloyd_on_distinct(
            self.corpus.counts, self.corpus.draws()
        )
        self.by_tfidf = brute.run_lloyd_on_distinct(
            self.corpus.tfidf, self.corpus.draws()
        )

    def numeric_run(self, k, iterations):
        initial_centroids = brute.different(
            self.points, [brute.draw(vec_id) for vec_id in self.vec_ids]
        )[:k]
        return brute.run_lloyd(self.points, initial_centroids, iterations)

    def review_clusters(self):
        """Return (review text, squared distance) pairs grouped by the ID of the nearest initial centroid."""
        corpus = brute.DenseCorpus(
            (review["text"] for review in self.reviews), self.start_buckets
        )
        cluster_ids, centroids = corpus.centroids(self.start_rows)
        members = defaultdict(list)
        for text, label, sq_dist in zip(
            corpus.texts, *brute.nearest(corpus.counts, centroids)
        ):
            members[cluster_ids[label]].append((text, sq_dist))
        return members


@pytest.fixture(scope="module")
def tables(data_dir):
    return ReferenceTables(data_dir)


def expected_report(corpus, step):
    return [
        (
            "K-Means",
            step.wsse,
            label + 1,
            step.sizes[label],
            step.errors[label],
            corpus.top_terms(centroid),
        )
        for label, centroid in enumerate(step.centroids)
    ]


def read_report_rows(path):
    report = json.loads(path.read_text())
    assert list(report) == ["algorithm", "WSSE", "clusters"]
    assert [list(cluster) for cluster in report["clusters"]] == [
        ["id", "size", "error", "terms"]
    ] * len(report["clusters"])
    return [
        (report["algorithm"], report["WSSE"], *cluster.values())
        for cluster in report["clusters"]
    ]


def test_lloyd_from_given_centroids(spark, data_dir, tables, tmp_path):
    step = brute.run_lloyd(tables.corpus.tfidf, tables.start)[-1]
    expected = zip(tables.line_ids, np.take(tables.start_ids, step.labels), step.scores)
    assert_same_rows(
        lloyd.lloyd_from_given_centroids(spark, data_dir, str(tmp_path)), expected
    )
    stored_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(
        stored_df.filter("weight != 0"),
        tables.corpus.entries(tables.start_ids, step.centroids),
    )


def test_resumed_run_matches_uninterrupted_run(spark, data_dir, tables):
    expected = tables.corpus.entries(range(1, 6), tables.by_tfidf[-1].centroids)
    assert_same_rows(lloyd.resume_lloyd_after_stop(spark, data_dir), expected)


def test_cosine_kmeans(spark, data_dir, tables):
    norms = np.linalg.norm(tables.corpus.tfidf, axis=1)
    nonzero = norms > 0
    points = tables.corpus.tfidf[nonzero] / norms[nonzero, None]
    step = brute.run_lloyd(
        points,
        brute.different(points, np.array(tables.corpus.draws())[nonzero])[:5],
        cosine=True,
    )[-1]
    expected = zip(np.array(tables.line_ids)[nonzero], step.labels + 1, step.scores)
    assert_same_rows(lloyd.cosine_kmeans(spark, data_dir), expected)


def test_lloyd_until_stable(spark, data_dir, tables):
    steps = tables.numeric_run(8, 50)
    n_iter = next(
        (
            n
            for n in range(1, 51)
            if np.array_equal(steps[n].labels, steps[n - 1].labels)
        ),
        50,
    )
    expected = zip(
        range(1, 9),
        steps[n_iter].centroids,
        steps[n_iter].sizes,
        steps[n_iter].errors,
        [n_iter] * 8,
    )
    assert_same_rows(lloyd.lloyd_until_stable(spark, data_dir), expected)


def test_cluster_embeddings(spark, data_dir):
    embeddings = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in read_rows(data_dir, "embeddings")
    }
    valid_embeddings = {
        vec_id: point
        for vec_id, point in embeddings.items()
        if len(point) == 64 and np.isfinite(point).all()
    }
    points = np.array(list(valid_embeddings.values()))
    step = brute.run_lloyd_on_distinct(
        points, [brute.draw(vec_id) for vec_id in valid_embeddings], k=10
    )[-1]
    labels, sq_dist = brute.nearest(points, step.centroids)
    assert_same_rows(
        lloyd.cluster_embeddings(spark, data_dir),
        zip(valid_embeddings, labels + 1, sq_dist),
    )


def test_cluster_businesses(spark, data_dir, tables):
    valid_reviews = [
        review for review in tables.reviews if review["business_id"] is not None
    ]
    corpus = brute.DenseCorpus(
        (review["text"] for review in valid_reviews), tables.start_buckets
    )
    business_ids = np.array([review["business_id"] for review in valid_reviews])
    unique_ids, review_counts = np.unique(business_ids, return_counts=True)
    cluster_ids, initial_centroids = corpus.centroids(tables.start_rows)
    step = brute.run_lloyd(
        np.array(
            [corpus.tfidf[business_ids == key].mean(axis=0) for key in unique_ids]
        ),
        initial_centroids,
    )[-1]
    expected = zip(
        unique_ids, review_counts, np.take(cluster_ids, step.labels), step.scores
    )
    assert_same_rows(lloyd.cluster_businesses(spark, data_dir), expected)


def test_lloyd_per_city(spark, data_dir, tables):
    city_by_business = {
        row["business_id"]: row["city"] for row in read_rows(data_dir, "businesses")
    }
    expected = []
    for city in {
        city_by_business.get(review["business_id"]) for review in tables.reviews
    } - {None}:
        city_reviews = [
            review
            for review in tables.reviews
            if city_by_business.get(review["business_id"]) == city
        ]
        points = brute.DenseCorpus(review["text"] for review in city_reviews).tfidf
        step = brute.run_lloyd_on_distinct(
            points, [brute.draw(review["review_id"]) for review in city_reviews]
        )[-1]
        expected += [
            (city, cluster_id, *totals)
            for cluster_id, totals in enumerate(zip(step.sizes, step.errors), 1)
        ]
    assert_same_rows(lloyd.lloyd_per_city(spark, data_dir), expected)


def test_cross_validation(spark, data_dir, tables):
    corpus, expected = tables.corpus, []
    folds = np.array(
        [
            int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 5
            for text in corpus.texts
        ]
    )
    ref_masks = (
        brute.nearest(corpus.tfidf, tables.by_tfidf[-1].centroids)[0]
        == np.arange(5)[:, None]
    )
    for fold in range(5):
        points = corpus.counts * brute.idf(corpus.counts[train := folds != fold])
        fitted = brute.run_lloyd_on_distinct(
            points[train], np.array(corpus.draws())[train]
        )[-1]
        labels, sq_dist = brute.nearest(points, fitted.centroids)
        for cluster in range(5):
            mask = labels == cluster
            jaccard_scores = [
                (
                    (mask & ref_mask).sum() / (mask | ref_mask).sum()
                    if ref_mask.any()
                    else -1
                )
                for ref_mask in ref_masks
            ]
            totals = [
                total
                for split in (mask & train, mask & ~train)
                for total in (split.sum(), sq_dist[split].sum())
            ]
            expected.append(
                (
                    fold,
                    cluster + 1,
                    *totals,
                    np.argmax(jaccard_scores) + 1,
                    max(jaccard_scores),
                )
            )
    assert_same_rows(lloyd.cross_validate_topics(spark, data_dir), expected)


def test_latent_topic_map(spark, data_dir, tables):
    rows_by_id = {
        row.line_id: row for row in lloyd.latent_topic_map(spark, data_dir).collect()
    }
    rows = [rows_by_id[line_id] for line_id in tables.line_ids]
    points = tables.corpus.tfidf
    coords = np.array([row.coords for row in rows])
    assert np.square(coords).sum(axis=0) == pytest.approx(
        np.linalg.eigvalsh(points @ points.T)[:-21:-1], rel=0.02
    )
    initial_centroids = brute.different(
        np.hstack([coords, points]), tables.corpus.draws()
    )[:5, :20]
    step = brute.run_lloyd(coords, initial_centroids)[-1]
    expected = zip(
        tables.line_ids,
        np.square(points).sum(axis=1),
        coords,
        step.labels + 1,
        step.scores,
    )
    assert_same_rows(rows_by_id.values(), expected)


def test_topic_coherence(spark, data_dir, tables):
    expected = []
    for mode, step in (("W", tables.by_counts[-1]), ("T", tables.by_tfidf[-1])):
        term_lists = [tables.corpus.top_terms(centroid) for centroid in step.centroids]
        scores = [brute.coherence(terms, tables.corpus.texts) for terms in term_lists]
        scored_clusters = [
            (score, size)
            for score, size in zip(scores, step.sizes)
            if score is not None
        ]
        weighted_mean = sum(score * size for score, size in scored_clusters) / sum(
            size for _, size in scored_clusters
        )
        for label, terms in enumerate(term_lists):
            shared_count = sum(
                any(term in other for other in term_lists if other is not terms)
                for term in terms
            )
            expected.append(
                (
                    mode,
                    label + 1,
                    step.sizes[label],
                    terms,
                    scores[label],
                    shared_count,
                    weighted_mean,
                )
            )
    assert_same_rows(lloyd.topic_coherence(spark, data_dir), expected)


def test_merge_topics_matches_ward_linkage(spark, data_dir, tables):
    points = brute.different(tables.corpus.tfidf, tables.corpus.draws())
    labels = brute.run_lloyd(points, points[:32])[-1].labels + 1
    members = {label: points[labels == label] for label in np.unique(labels).tolist()}
    errors = {
        node: brute.compute_wsse(node_points) for node, node_points in members.items()
    }
    means = {node: node_points.mean(axis=0) for node, node_points in members.items()}
    parents = {}
    totals = {}

    def compute_ward_cost(pair):
        return np.square(means[pair[0]] - means[pair[1]]).sum() / sum(
            1 / len(members[node]) for node in pair
        )

    for node in range(33, 32 + len(members)):
        pair = min(
            combinations(means, 2), key=lambda pair: round(compute_ward_cost(pair), 7)
        )
        members[node] = np.vstack([members[child] for child in pair])
        errors[node], means[node] = brute.compute_wsse(members[node]), members[
            node
        ].mean(axis=0)
        for child in pair:
            parents[child] = node
            del means[child]
        totals[node] = sum(errors[remaining] for remaining in means)
    expected = [
        (
            node,
            parents.get(node),
            len(node_points),
            errors[node],
            totals.get(node),
            tables.corpus.top_terms(node_points.sum(axis=0)),
        )
        for node, node_points in members.items()
    ]
    assert_same_rows(lloyd.merge_topics_bottom_up(spark, data_dir), expected)


def test_convergence_trace(spark, data_dir, tables):
    steps = tables.by_counts
    reassignments = [None] + [
        (after.labels != before.labels).sum() for before, after in zip(steps, steps[1:])
    ]
    expected = [
        (iteration, step.wsse, reassignments[iteration], step.sizes)
        for iteration, step in enumerate(steps)
    ]
    assert_same_rows(lloyd.lloyd_convergence_trace(spark, data_dir), expected)


def test_elbow_sweep(spark, data_dir, tables):
    points = brute.different(tables.corpus.tfidf, tables.corpus.draws())
    steps = {k: brute.run_lloyd(points, points[:k])[-1] for k in (1, 2, 3, 5, 8, 12)}
    expected = [
        (k, step.wsse, step.sizes.min(), step.sizes.max()) for k, step in steps.items()
    ]
    assert_same_rows(lloyd.elbow_sweep(spark, data_dir), expected)


def test_best_of_restarts(spark, data_dir, tables, tmp_path):
    corpus = tables.corpus
    steps = {
        seed: brute.run_lloyd_on_distinct(corpus.tfidf, corpus.draws(seed))[-1]
        for seed in range(42, 47)
    }
    best_seed = min(steps, key=lambda seed: (round(steps[seed].wsse, 6), seed))
    expected = [
        (seed, step.wsse, step.sizes, seed == best_seed) for seed, step in steps.items()
    ]
    assert_same_rows(lloyd.best_of_restarts(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        corpus.entries(range(1, 6), steps[best_seed].centroids),
    )


def test_compare_counts_and_tfidf(spark, data_dir, tables):
    tf_labels = (
        brute.nearest(tables.corpus.counts, tables.by_counts[-1].centroids)[0] + 1
    )
    tfidf_labels = (
        brute.nearest(tables.corpus.tfidf, tables.by_tfidf[-1].centroids)[0] + 1
    )
    pairs = np.triu_indices(len(tf_labels), 1)
    same_tf_cluster, same_tfidf_cluster = (
        (labels[:, None] == labels)[pairs] for labels in (tf_labels, tfidf_labels)
    )
    expected_index = same_tf_cluster.mean() * same_tfidf_cluster.mean()
    max_index = (same_tf_cluster.mean() + same_tfidf_cluster.mean()) / 2
    adjusted_rand = ((same_tf_cluster & same_tfidf_cluster).mean() - expected_index) / (
        max_index - expected_index
    )
    expected = [
        (*pair, count, adjusted_rand)
        for pair, count in Counter(zip(tf_labels, tfidf_labels)).items()
    ]
    assert_same_rows(lloyd.compare_counts_and_tfidf(spark, data_dir), expected)


def test_split_largest_cluster(spark, data_dir, tables):
    labels = brute.nearest(tables.corpus.tfidf, tables.by_tfidf[-1].centroids)[0]
    member_indices = np.flatnonzero(labels == np.bincount(labels).argmax())
    subcorpus = brute.DenseCorpus(
        tables.corpus.texts[index] for index in member_indices
    )
    centroids = brute.run_lloyd_on_distinct(subcorpus.tfidf, subcorpus.draws())[
        -1
    ].centroids
    subcluster_ids = dict(
        zip(member_indices, brute.nearest(subcorpus.tfidf, centroids)[0] + 1)
    )
    expected = [
        (line_id, labels[index] + 1, subcluster_ids.get(index))
        for index, line_id in enumerate(tables.line_ids)
    ]
    assert_same_rows(lloyd.split_largest_cluster(spark, data_dir), expected)


def assert_totals_match_centroids(rows, points):
    centroids = np.array([row.centre for row in sorted(rows)])
    step = brute.run_lloyd(points, centroids, 0)[0]
    assert_same_rows(
        rows, zip(range(1, len(rows) + 1), centroids, step.sizes, step.errors)
    )


def expected_silhouettes(tables, squared):
    labels, _ = brute.nearest(tables.corpus.tfidf, tables.start)
    scores = brute.compute_silhouettes(tables.corpus.tfidf, labels, squared)
    return [
        (
            tables.start_ids[label],
            (labels == label).sum(),
            scores[labels == label].mean(),
            scores.mean(),
        )
        for label in sorted(set(labels))
    ]


def test_exact_silhouette(spark, data_dir, tables):
    assert_same_rows(
        quality.cluster_silhouette(spark, data_dir),
        expected_silhouettes(tables, squared=True),
    )


def test_approximate_silhouette(spark, data_dir, tables):
    expected = [
        (*row[:2], pytest.approx(row[2], abs=0.02))
        for row in expected_silhouettes(tables, squared=False)
    ]
    assert sorted(collect_rows(quality.approx_silhouette(spark, data_dir))) == expected


def test_cluster_separation(spark, data_dir, tables):
    labels, _ = brute.nearest(tables.corpus.tfidf, tables.start)
    members = {
        tables.start_ids[label]: tables.corpus.tfidf[labels == label]
        for label in sorted(set(labels))
    }
    centroids = {cluster: points.mean(axis=0) for cluster, points in members.items()}
    scatters = {
        cluster: np.linalg.norm(members[cluster] - centroids[cluster], axis=1).mean()
        for cluster in members
    }
    similarities = defaultdict(dict)
    for a, b in combinations(members, 2):
        similarities[a][b] = similarities[b][a] = (
            scatters[a] + scatters[b]
        ) / np.linalg.norm(centroids[a] - centroids[b])
    most_similar = {
        cluster: max(others.items(), key=lambda pair: pair[1])
        for cluster, others in similarities.items()
    }
    davies_bouldin = np.mean([similarity for _, similarity in most_similar.values()])
    expected = [
        (cluster, scatters[cluster], *most_similar[cluster], davies_bouldin)
        for cluster in members
    ]
    assert_same_rows(quality.cluster_separation(spark, data_dir), expected)


def test_vocabulary_growth(spark, data_dir, tables):
    words_by_month = defaultdict(list)
    for review in filter(lambda review: review["posted_at"], tables.reviews):
        words_by_month[review["posted_at"].date().replace(day=1)] += review[
            "text"
        ].split()
    vocabulary, expected = set(), []
    for month, words in sorted(words_by_month.items()):
        vocabulary.update(words)
        counts = (
            len(set(words)),
            len(vocabulary),
            len(set(map(brute.bucket_of, vocabulary))),
        )
        expected.append(
            (
                month,
                len(words),
                *(pytest.approx(count, rel=0.05, abs=2) for count in counts),
            )
        )
    assert (
        sorted(collect_rows(reviews.approx_vocabulary_growth(spark, data_dir)))
        == expected
    )


def test_distance_quantiles(spark, data_dir, tables):
    clusters = tables.review_clusters()
    rows = reviews.approx_distance_quantiles(spark, data_dir).collect()
    assert {row.cluster_id: row["size"] for row in rows} == {
        key: len(members) for key, members in clusters.items()
    }
    for row in rows:
        distances = sorted(
            math.sqrt(sq_dist) for _, sq_dist in clusters[row.cluster_id]
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * len(distances))
            max_rank = math.ceil((quantile + 0.005) * len(distances))
            assert (
                distances[max(min_rank, 1) - 1] - 1e-9
                <= estimate
                <= distances[max_rank - 1] + 1e-9
            )


def test_frequent_terms(spark, data_dir, tables):
    rows = reviews.approx_frequent_terms(spark, data_dir).collect()
    clusters = tables.review_clusters()
    assert {row.cluster_id for row in rows} == set(clusters)
    for cluster, members in clusters.items():
        counts = Counter(word for text, _ in members for word in text.split())
        cluster_rows = [row for row in rows if row.cluster_id == cluster]
        assert {word for word in counts if counts[word] >= 0.005 * counts.total()} <= {
            row.term for row in cluster_rows
        }
        for row in cluster_rows:
            assert (
                row.n_words == counts.total()
                and counts[row.term] >= 0.004 * row.n_words
            )
            assert abs(row.occurrences - counts[row.term]) <= 0.001 * row.n_words


def test_streaming_kmeans(spark, data_dir, tables):
    changes = brute.get_long_texts(
        [row for row in read_rows(data_dir, "review_feed") if not row["deleted"]],
        "change_id",
    )
    assert_same_rows(
        streams.stream_kmeans_updates(spark, data_dir),
        brute.daily_kmeans(changes, tables.start_rows),
    )
