"""Job tests on a synthetic corpus small enough to compute every expected value by hand.

Of the seven lines, three contain "a", three "b" and one "c", so their IDF weights are L, L and 2L with
L = ln 2, and an unseen term has weight 3L. The centroids are {a: 1}, {b: 2} and a distant one with no members.
"""

import math
from datetime import date, datetime

import pytest

from tests.brute_force import bucket_of
from tests.support import assert_same_rows, write_rows
from topicmill.queries import centroids, quality, reviews, streams

LOG_2 = math.log(2)
A, B, C = map(bucket_of, "abc")

LINES = ["a", "a", "a b b b", "b", " ".join("b" * 12), "c", " "]
CENTROIDS = [(1, A, 1.0), (2, B, 2.0), (3, C, 1000.0)]
REVIEWS = [
    (1, 1, datetime(2023, 1, 1), 5, "A! " * 51),
    (1, 1, datetime(2023, 1, 1), 5, "A! " * 51),
    (2, 1, datetime(2023, 1, 31, 23), None, "b " * 52),
    (3, 1, datetime(2023, 2, 9), 2, "a " * 50 + "new new"),
    (4, 9, datetime(2023, 3, 9), 1, "b " * 51),
    (5, 9, datetime(2023, 3, 9), 1, "a " * 50),
]

EXPECTED = {
    centroids.cluster_sizes_and_errors: [
        (1, 4, 3.0, 106.0, 3, 3.0, 106.0),
        (2, 3, 103.0, 106.0, 3, 103.0, 106.0),
        (3, 0, 0.0, 106.0, 0, 0.0, 106.0),
    ],
    streams.stream_cluster_totals: [
        (1, 3, 3.0, 106.0),
        (2, 3, 103.0, 106.0),
        (3, 0, 0.0, 106.0),
    ],
    quality.assignment_margins: [
        (1, 1, 2, 1.0),
        (2, 1, 2, 1.0),
        (3, 2, 1, 7 / 9),
        (4, 2, 1, 1 / 2),
        (5, 2, 1, 45 / 145),
        (6, 1, 2, 3 / 5),
        (7, 1, 2, 3 / 4),
    ],
    centroids.cluster_vector_sums: [
        (1, A, 2 * LOG_2),
        (1, B, LOG_2),
        (1, C, 2 * LOG_2),
        (2, A, LOG_2),
        (2, B, 15 * LOG_2),
    ],
    centroids.reassign_lines: [
        (3, 2, 1, True),
        (5, 2, 2, False),
        *((line_id, 1, 1, False) for line_id in (1, 2, 4, 6, 7)),
    ],
    quality.cluster_exemplars: [
        (1, 1, 1, 1.0, "a"),
        (2, 1, 5, 1.0, LINES[4]),
        (2, 2, 3, 3 / 10**0.5, LINES[2]),
    ],
    reviews.business_topic_mix: [
        (1, 1, "Cafe", 2, 2 / 3, True),
        (1, 2, "Cafe", 1, 1 / 3, False),
        (9, 2, None, 1, 1.0, True),
    ],
    reviews.monthly_topic_trend: [
        (date(2023, 1, 1), 1, 1, 0.5, 5.0, 2500.0, 1),
        (date(2023, 1, 1), 2, 1, 0.5, None, 2500.0, 1),
        (date(2023, 2, 1), 1, 1, 1.0, 2.0, 2405.0, 0),
        (date(2023, 3, 1), 2, 1, 1.0, 1.0, 2401.0, 1),
    ],
    reviews.label_reviews_by_topic: [
        (1, 1, (51 * LOG_2 - 1) ** 2, 0),
        (2, 2, (52 * LOG_2 - 2) ** 2, 0),
        (3, 1, (50 * LOG_2 - 1) ** 2 + (6 * LOG_2) ** 2, 2),
        (4, 2, (51 * LOG_2 - 2) ** 2, 0),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    tables = {
        "corpus_lines": ("line_id text", enumerate(LINES, 1)),
        "start_centroids": ("cluster_id bucket weight", CENTROIDS),
        "reviews": ("review_id business_id posted_at stars text", REVIEWS),
        "businesses": ("business_id business_name", [(1, "Cafe")]),
    }
    for name, (columns, rows) in tables.items():
        write_rows(data_dir, name, [dict(zip(columns.split(), row)) for row in rows])
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_values(spark, example_dir, job):
    assert_same_rows(job(spark, example_dir), EXPECTED[job])
