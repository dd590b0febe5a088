import random
import re
import zlib
from collections import Counter

import numpy as np

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs,
    make_empty_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, read_rows
from topicmill.llm.quality_rules import (
    BOILERPLATE_PHRASES,
    LINE_FAULTS,
    LINK_LABELS,
    QualityRules,
)
from topicmill.llm.queries import quality_verdicts

MEASURES = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
VERDICT_COLUMNS = ["doc_id", "kept", *(f"n_{fault}_lines" for fault in LINE_FAULTS)]
SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]{0,3}"""


def reference_metrics(doc_id, text):
    words = re.findall(r"[^ \t-\r]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def reference_line_fault(line, words):
    n_separators, n_symbols, n_exclamations = (
        sum(map(line.count, chars)) for chars in ("|>»›•·", "#*$%&|<>", "!")
    )
    letter_indices = [
        i for i, char in enumerate(" ".join(words)) if char.isalpha()
    ] or [0]
    label = " ".join(words)[letter_indices[0] : letter_indices[-1] + 1].lower()
    if n_separators >= max(2, len(words) / 4) or (
        len(words) <= 4 and label in LINK_LABELS
    ):
        return "navigation"
    if len(words) <= 30 and any(
        phrase in line.lower() for phrase in BOILERPLATE_PHRASES
    ):
        return "boilerplate"
    is_noisy = (
        n_symbols >= 3 and 10 * n_symbols > len("".join(words))
    ) or n_exclamations >= max(3, len(words) / 2)
    contains_sentence = len(words) >= 10 and re.search(rf"{SENTENCE_END}[ \t-\r]", line)
    return (
        "punctuation"
        if is_noisy
        or not (re.search(rf"{SENTENCE_END}\Z", words[-1]) or contains_sentence)
        else None
    )


def reference_verdict(doc_id, text):
    """Return the document ID, kept flag, failed line count per rule and CRC32 of the cleaned text."""
    lines = [
        (line, words)
        for line in (text or "").split("\n")
        if (words := re.findall(r"[^ \t-\r]+", line))
    ]
    faults = [reference_line_fault(*line) for line in lines]
    removed_chars = sum(
        len("".join(words)) for (_, words), fault in zip(lines, faults) if fault
    )
    _, _, word_chars, *_, failed = reference_metrics(doc_id, text)
    clean_text = "\n".join(line for (line, _), fault in zip(lines, faults) if not fault)
    return (
        doc_id,
        not failed and 2 * removed_chars <= word_chars,
        *map(faults.count, LINE_FAULTS),
        zlib.crc32(clean_text.encode()),
    )


def test_verdicts_match_reference_on_random_lines(spark):
    rng = random.Random(1)
    fragments = [
        *"|»!#.\n\n\n",
        "!! ",
        '?"',
        "$% ",
        " | ",
        "Read More",
        "Terms of Use ",
        "。",
        "\r",
        ".\n",
    ]

    def make_text(size):
        return "".join(
            rng.choice(
                [f"{generate_text(rng.random(), 3)[:-1]} ", rng.choice(fragments)]
            )
            for _ in range(size)
        )

    rows = EDGE_CASE_ROWS + [(100 + i, make_text(i % 40)) for i in range(600)]
    expected = [reference_verdict(*row) for row in rows]
    assert all(sum(row[column] > 0 for row in expected) > 15 for column in range(1, 5))
    assert_same_rows(
        QualityRules()
        .apply(make_docs(spark, rows))
        .selectExpr(*VERDICT_COLUMNS, "crc32(clean_text)"),
        expected,
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b ",
        "A\n",
        "\n",
        "😀#\t",
        "\r",
        "\u00a0",
        "\u2028",
        "<",
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + size, "".join(rng.choices(fragments, k=size))) for size in range(200)
    ]
    result_df = QualityRules().apply(with_conflicting_columns(make_docs(spark, rows)))
    assert_same_rows(
        result_df.select(MEASURES), [reference_metrics(*row) for row in rows]
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").collect() == []
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    assert QualityRules().apply(make_empty_docs(spark)).collect() == []


def test_each_rule_removes_matching_lines(spark):
    good = [
        generate_text(1, 60),
        '"Is it so?"\r',
        generate_text(2, 12) + " and so on",
        "It costs $5 & more.",
    ]
    bad = [
        "Home | News | About us.",
        "« Next page",
        "All Rights Reserved.",
        "no end",
        "a### b$$$.",
        "Go!! Now!!",
    ]
    row = (
        QualityRules()
        .apply(make_docs(spark, ["\n".join([*bad[:3], *good, "", *bad[3:]])]))
        .first()
    )
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 3)
    assert row.clean_text == "\n".join(good) and row.kept


def test_clean_drops_documents_with_over_half_of_text_removed(spark):
    body = "a b c d e f g h i."
    docs = with_conflicting_columns(
        make_docs(spark, [f"{body}\n{'x' * 10}", f"{body}\n{'x' * 11}", None])
    )
    cleaned_df = QualityRules().clean(docs)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(cleaned_df.select("doc_id", "text", "kept"), [(0, body, "mine")])


def test_sample_documents_match_reference_and_labels(spark, sample_dir):
    rows = quality_verdicts(spark, sample_dir).collect()
    expected = [
        reference_metrics(row["doc_id"], row["text"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    verdicts = [
        reference_verdict(row["doc_id"], row["text"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        [[row[name] for name in (*VERDICT_COLUMNS, "clean_crc32")] for row in rows],
        verdicts,
    )
    kept_by_id = {row.doc_id: row.kept for row in rows}
    assert (
        np.mean(
            [
                kept_by_id[label["doc_id"]] == label["quality"]
                for label in read_rows(sample_dir, "labels")
            ]
        )
        > 0.9
    )
