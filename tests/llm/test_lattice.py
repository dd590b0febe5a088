import math
import random

import numpy as np
import pyarrow as pa
import pytest

from topicmill.llm.lattice import Lattice, PieceTrie

TRIE = PieceTrie(
    [
        b"ab",
        b"ba",
        b"aba",
        b" a",
        b" abab",
        b"bb",
        "中文".encode(),
        b"ab" * 15,
        b"a" * 80,
    ]
)
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(TRIE.pieces)}


def enumerate_segmentations(word):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in PIECE_IDS:
            yield from (
                [PIECE_IDS[word[:size]], *rest]
                for rest in enumerate_segmentations(word[size:])
            )


def reference_forward_backward(word, probabilities):
    """Compute one word's log-likelihood and expected piece counts in log space, without splitting into blocks."""
    data = f" {word}".encode()
    log_probs = np.log(probabilities)
    piece_counts = np.zeros_like(probabilities)
    spans = [
        (start, end)
        for start in range(len(data))
        for end in range(start + 1, len(data) + 1)
    ]
    edges = [
        (start, end, PIECE_IDS[data[start:end]])
        for start, end in spans
        if data[start:end] in PIECE_IDS
    ]
    forward = [0.0] + [-math.inf] * len(data)
    backward = [-math.inf] * len(data) + [0.0]
    for start, end, piece in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_probs[piece])
    for start, end, piece in reversed(edges):
        backward[start] = np.logaddexp(
            backward[start], log_probs[piece] + backward[end]
        )
        piece_counts[piece] += math.exp(
            forward[start] + log_probs[piece] + backward[end] - forward[-1]
        )
    return forward[-1], piece_counts


def test_forward_and_backward_sum_over_all_segmentations():
    words = ["ababab", "b", "abbaé", "abab"]
    counts = np.array([1, 5, 2, 3])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 2).T
    likelihoods = []
    piece_counts = np.zeros(len(TRIE.pieces))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        likelihoods.append(sum(probabilities[path].prod(0) for path in paths))
        for path in paths:
            np.add.at(
                piece_counts,
                path,
                count * probabilities[path, 0].prod() / likelihoods[-1][0],
            )
    lattice = Lattice(TRIE, pa.array(words))
    np.testing.assert_allclose(
        lattice.log_likelihoods(probabilities), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(probabilities[:, 0].copy(), counts), piece_counts
    )


@pytest.mark.parametrize("largest_exponent", [-8, -4, -1])
def test_long_words_include_all_segmentations(largest_exponent):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("ab", k=size)) for size in (1, 34, 35, 36, 37, 71, 72, 300)
    ]
    words += ["ab" * 100, "a" * 250, "z" * 200, "x" + "中文" * 40, "b"]
    counts = np.arange(len(words)) + 1
    probabilities = 10 ** np.random.default_rng(1).uniform(
        -8, largest_exponent, (len(TRIE.pieces), 2)
    )
    lattice = Lattice(TRIE, pa.array(words))
    for model_probs, scores in zip(
        probabilities.T, lattice.log_likelihoods(probabilities).T, strict=True
    ):
        log_likelihoods, piece_counts = zip(
            *(reference_forward_backward(word, model_probs) for word in words)
        )
        np.testing.assert_allclose(scores, log_likelihoods, rtol=1e-10)
        np.testing.assert_allclose(
            lattice.expected_counts(model_probs, counts),
            counts @ np.array(piece_counts),
            atol=1e-12,
        )


def test_very_long_word_is_scored_without_truncation():
    low_probs = np.full((len(TRIE.pieces), 4), [1e-8, 1e-7, 1e-6, 1e-5])
    scores = Lattice(TRIE, pa.array(["z" * 599_999, "z"])).log_likelihoods(low_probs)
    np.testing.assert_allclose(scores, np.outer([600_000, 2], np.log(low_probs[0])))
