from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from topicmill.llm import execution
from topicmill.llm.sieve import MAX_FAN_OUT, Pairs, Sieve


def simulate_shuffle(outputs):
    """Simulate the shuffle between two levels, returning one Arrow table of payloads per group."""
    payloads_by_group = defaultdict(list)
    for groups, packed in outputs:
        for group, payload in zip(
            np.asarray(groups).tolist(), packed.to_pylist(), strict=True
        ):
            payloads_by_group[group].append(payload)
    return [
        pa.table({"group": [group] * len(payloads), "parcel": payloads})
        for group, payloads in payloads_by_group.items()
    ]


@pytest.mark.parametrize("groups", [1, 200, 250_000, 25_000_000, 10**9])
def test_fan_out_per_chunk_is_bounded_for_any_group_count(groups):
    sieve = Sieve.of(groups, (1 << 50) - 1)
    rng = np.random.default_rng(0)
    tokens = sieve.tokens_of(rng.integers(0, 1 << 64, 100_000, np.uint64))
    assert sieve.fan_out**sieve.levels >= groups
    assert (
        len(sieve.send(Pairs(tokens, np.arange(100_000) << 33))[1]) <= MAX_FAN_OUT + 1
    )


def test_token_present_in_every_chunk_does_not_cause_skew():
    sieve = Sieve(3, 6, 0xFFFF)
    rng = np.random.default_rng(1)
    hot_key = rng.integers(0, 1 << 64, 1, np.uint64)
    outputs = [
        sieve.send(Pairs(sieve.tokens_of(hot_key), np.array([chunk_id])))
        for chunk_id in range(216)
    ]
    for level in (1, 2, 3):
        groups = simulate_shuffle(outputs)
        assert max(map(len, groups)) <= (6 if level > 1 else 18)
        outputs = [
            sieve.relay(level, group) if level < 3 else sieve.finish(group)
            for group in groups
        ]
    assert sorted(
        chunk_id
        for _, chunk_ids, _ in outputs
        for chunk_id in chunk_ids.flatten().to_pylist()
    ) == list(range(216))


@pytest.mark.parametrize("levels", [1, 3])
def test_repeated_tokens_have_exact_counts_and_chunk_ids(spark, monkeypatch, levels):
    monkeypatch.setattr(execution, "ROWS_PER_SALT", 10)
    sieve = Sieve(levels, 3, (63 << 33) | 1)
    rng = np.random.default_rng(2)
    vocabulary = sieve.tokens_of(rng.integers(0, 1 << 64, 2000, np.uint64))
    chunk_tokens = [
        [*vocabulary[np.unique(rng.zipf(1.2, 60) % 2000)].tolist(), -1 - i % 3]
        for i in range(40)
    ]

    def generate_chunks(batches):
        for i in (i for batch in batches for i in batch["id"].to_pylist()):
            yield Pairs(
                np.array(chunk_tokens[i]), np.full(len(chunk_tokens[i]), i << 33)
            )

    counts = Counter(token for tokens in chunk_tokens for token in tokens if token >= 0)
    expected = [
        (token, i << 33, counts[token])
        for i, tokens in enumerate(chunk_tokens)
        for token in tokens
    ]
    result_df = sieve.repeated(spark.range(40), generate_chunks).selectExpr(
        "token", "explode(holders)", "count"
    )
    assert_same_rows(result_df, [row for row in expected if row[2] != 1])
