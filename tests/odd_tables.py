"""Small edge-case versions of the standard tables. All text, including malformed records, is synthetic test data."""

import json
import math
import random
from datetime import datetime, timedelta

from tests.brute_force import bucket_of
from tests.support import write_rows

TOPICS = {
    "food": "pizza crust cheese oven sauce slice basil dough café eati".split(),
    "hotel": "hotel room lobby bed desk suite towel pillow jarr".split(),
    "garage": 'tire brake engine oil tow exhaust clutch say"what back\\slash'.split(),
}
FILLER_WORDS = "the and was a it".split()

EDGE_CASE_LINES = [
    "",
    "",
    " ",
    "    ",
    " pizza",
    "pizza  crust ",
    "crust  pizza",
    "pizza\tcrust",
    "Pizza",
    "eati jarr jarr",
    "jarr eati eati",
    "room bed",
    "room room room bed bed bed",
    "nothing shared",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked ロね 😀",
    "tire " * 400,
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!! -- 😀",
    "Don't  STOP -- now!\nOK_1 Café İstanbul \N{KELVIN SIGN}elvin well-made a\N{NO-BREAK SPACE}b c\vd\fe\rf",
    "word " * 50,
    "word " * 50 + "--",
    "word " * 50 + "more",
    "WORD\n" * 50 + "MORE!",
]

EDGE_CASE_PAYLOADS = [
    "",
    " \t",
    "export interrupted",
    "export interrupted",
    "null",
    "[]",
    "17",
    '"text"',
    "{}",
    '[{"review_id":1,"text":"in a list"}]',
    '{"review_id":2,"text":"cut off',
    '{"review_id":3,"text":"more follows"} x',
    '{"review_id":4,"text":"two"},{"review_id":5,"text":"objects"}',
    '{"review_id":6,"text":"stray bracket"}]',
    "{'review_id':7,'text':'single quotes'}",
    '  {"text":"","review_id":-8}  ',
    '{"review_id":"9","text":"id is a string"}',
    '{"review_id":10.5,"text":"id is a fraction"}',
    '{"review_id":9223372036854775808,"user_id":9223372036854775807,"text":"id is too large"}',
    '{"review_id":11,"text":12,"stars":2147483648}',
    '{"review_id":12,"text":{"text":"nested"},"stars":"five","date":20230101}',
    '{"review_id":13,"Text":"wrong case","reply":{"text":"nested"},"date":"2023-02-30"}',
    '{"review_id":14,"text":null,"stars":true,"date":"2023-2-3"}',
    '{"review_id":15,"text":"caf\\u00e9 \\"quoted\\"\\n\\ud83d\\ude00","stars":4,"date":"2024-02-29"}',
    '{"review_id":16,"text":"null","date":"2023-01-01T00:00"}',
    '{"review_id":17,"text":"long ago","date":"1500-03-01"}',
    '{"review_id":18,"text":"no such year","date":"0000-01-01"}',
]


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    for name, build_rows in TABLE_BUILDERS.items():
        write_rows(data_dir, name, build_rows(rng))


def generate_topic_text(rng, topic=None, words=None):
    vocabulary = TOPICS[topic or rng.choice(list(TOPICS))]
    return " ".join(
        [
            "the",
            *rng.choices(vocabulary * 2 + FILLER_WORDS, k=words or rng.randint(55, 90)),
        ]
    )


def _build_corpus_lines(rng):
    duplicate_text = generate_topic_text(rng, "food")
    texts = (
        [generate_topic_text(rng, words=rng.randint(3, 40)) for _ in range(110)]
        + EDGE_CASE_LINES
        + [duplicate_text] * 60
    )
    rng.shuffle(texts)
    ids = rng.sample(range(-50, 2000), len(texts))
    return [{"line_id": line_id, "text": text} for line_id, text in zip(ids, texts)]


def _build_start_centroids(_):
    weights = {
        -3: dict.fromkeys(TOPICS["food"], 1.5)
        | {"the": 1.0, "café": 2.0, "unused": 3.0},
        0: {"the": 0.0},
        7: dict.fromkeys(TOPICS["hotel"][:5], 1.25) | {"pizza": -0.5},
        8: dict.fromkeys(TOPICS["hotel"][4:], 1.25) | {"pizza": -0.5},
        20: {word: 1 + rank / 8 for rank, word in enumerate(TOPICS["garage"])},
        21: {"tire": 400.0},
        2**40: {"far": 4000.0, "": 2.0},
    }
    return [
        {"cluster_id": cluster_id, "bucket": bucket_of(word), "weight": weight}
        for cluster_id, centroid in weights.items()
        for word, weight in centroid.items()
    ]


def _build_businesses(_):
    businesses = [
        ("Big", "food"),
        ("Big", "hotel"),
        ("Big ", "Hotel"),
        ("BIG", None),
        (None, "garage"),
        ("Små", "garage"),
        ("", ""),
        ("Unvisited", "food"),
    ]
    return [
        {
            "business_id": i,
            "business_name": "Place" if i % 3 else None,
            "city": city,
            "category": category,
        }
        for i, (city, category) in enumerate(businesses)
    ]


def _build_reviews(rng):
    duplicate_text = generate_topic_text(rng, "hotel")
    texts = (
        [generate_topic_text(rng).capitalize() + "!" for _ in range(70)]
        + EDGE_CASE_TEXTS
        + [duplicate_text] * 20
        + [duplicate_text.upper()]
    )
    rng.shuffle(texts)
    timestamps = [
        None,
        datetime(2022, 1, 31, 23, 59, 59),
        datetime(2022, 2, 1),
        datetime(2022, 4, 9),
        datetime(2023, 1, 1),
    ]
    rows = [
        {
            "review_id": review_id,
            "business_id": rng.choices(
                [0, 1, 2, 3, 4, 5, 6, 99, None], [12, 6, 1, 2, 3, 5, 1, 1, 1]
            )[0],
            "stars": rng.choice([None, 1, 3, 5]),
            "posted_at": rng.choice(timestamps),
            "text": text,
        }
        for review_id, text in enumerate(texts, -5)
    ]
    return rows + rng.sample(rows, 10) + rows[7:8] * 40


def _build_review_feed(rng):
    rows = []
    for change_id in rng.sample(range(1000), 90):
        received_at = datetime(
            2024, 1, rng.choice([1, 2, 3, 5, 8]), rng.choice([0, 12, 23])
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(days=6),
            ]
        )
        rows.append(
            {
                "change_id": change_id,
                "review_id": rng.choice([3, rng.randint(0, 20), rng.randint(90, 110)]),
                "changed_at": received_at - delay,
                "received_at": received_at,
                "deleted": rng.random() < 0.2,
                "text": (
                    rng.choice(EDGE_CASE_TEXTS)
                    if rng.random() < 0.25
                    else generate_topic_text(rng)
                ),
            }
        )
    return rows + rng.sample(rows, 15)


def _build_review_dump(rng):
    texts = [generate_topic_text(rng) for _ in range(8)] + EDGE_CASE_TEXTS
    records = [
        json.dumps({"review_id": rng.choice([None, 20, 21]), "text": text})
        for text in texts
    ]
    return [
        {"dump_id": dump_id, "payload": payload}
        for dump_id, payload in enumerate(records + EDGE_CASE_PAYLOADS + records[:3])
    ]


def _generate_point(rng, dims):
    cluster_id = rng.randrange(8)
    return [round(rng.gauss(5 * (dim % 8 == cluster_id), 1), 1) for dim in range(dims)]


def _build_doc_vectors(rng):
    points = [_generate_point(rng, 32) for _ in range(150)]
    vectors = [(32, None, point) for point in points + points[:1] * 30]
    vectors += [
        (32, list(range(32)), points[1]),
        (32, [], []),
        (32, [3], [0.0]),
        (32, None, [-0.0] * 32),
    ]
    vectors += [(32, [0, 31], [1.5, -2.0])]
    vectors += [
        (16, None, points[0]),
        (None, None, points[0]),
        (32, None, None),
        (32, None, []),
        (32, [1], None),
    ]
    vectors += [
        (32, None, [invalid] + points[0][1:])
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    vectors += [
        (32, indices, [1.0, 2.0])
        for indices in ([3, 3], [9, 3], [-1, 3], [3, 32], [None, 3], [3, None], [3])
    ]
    return [
        {"vec_id": vec_id, "dims": dims, "indices": indices, "weights": weights}
        for vec_id, (dims, indices, weights) in enumerate(vectors, -3)
    ]


def _build_embeddings(rng):
    points = [_generate_point(rng, 64) for _ in range(60)]
    invalid_embeddings = [
        None,
        [],
        points[0][1:],
        [None] + points[0][1:],
        [math.nan] + points[0][1:],
    ]
    embeddings = points + points[:1] * 20 + [[0.0] * 64] + invalid_embeddings
    return [
        {"vec_id": vec_id, "embedding": embedding}
        for vec_id, embedding in enumerate(embeddings)
    ]


def _build_documents(rng):
    texts = EDGE_CASE_TEXTS + [
        "ΟΔΟΣ ΣΟΦΟΣ! Straße ÉTÉ e\N{COMBINING ACUTE ACCENT} ロね、٣ ½ Ⅷ",
        "été " * 51,
    ]
    texts += [generate_topic_text(rng).replace("o", "Ø") for _ in range(40)] + texts[
        -1:
    ] * 3
    languages = rng.choices(["no", "fr", "el", None], [12, 6, 1, 1], k=len(texts))
    return [
        {"doc_id": doc_id, "text": text, "lang": languages[doc_id]}
        for doc_id, text in enumerate(texts)
    ]


# Each entry is (run_mode, num_clusters, iterations, expected status).
REQUESTS = [
    ("W", "+3", "02", "done"),
    ("W", "3", "2", "done"),
    ("T", "1", "-0", "done"),
    ("K", "1", "1", "done"),
    ("K", "3", "4", "done"),
    ("B", "000000000002", "3", "done"),
    ("T", "2147483647", "1", "too_few_vectors"),
    ("W", "500", "1", "too_few_vectors"),
    ("k", "8", "20", "bad_mode"),
    ("T ", "0", "-1", "bad_mode"),
    (None, None, None, "bad_mode"),
    ("K", "2147483648", "20", "bad_clusters"),
    ("W", "5\n", "20", "bad_clusters"),
    ("W", "٣", "20", "bad_clusters"),
    ("T", "5.0", "20", "bad_clusters"),
    ("W", "0", None, "bad_clusters"),
    ("B", "8", "0", "bad_iterations"),
    ("W", "5", "", "bad_iterations"),
    ("T", "5", "-1", "bad_iterations"),
]


def _build_run_requests(_):
    return [
        {
            "request_id": request_id,
            "run_mode": mode,
            "num_clusters": k,
            "iterations": iterations,
        }
        for request_id, (mode, k, iterations, _) in enumerate(REQUESTS)
    ]


TABLE_BUILDERS = {
    "corpus_lines": _build_corpus_lines,
    "start_centroids": _build_start_centroids,
    "businesses": _build_businesses,
    "reviews": _build_reviews,
    "review_feed": _build_review_feed,
    "review_dump": _build_review_dump,
    "doc_vectors": _build_doc_vectors,
    "embeddings": _build_embeddings,
    "documents": _build_documents,
    "run_requests": _build_run_requests,
}
