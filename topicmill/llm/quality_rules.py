"""Line-level quality filtering: remove lines that fail the rules, then reject documents that lose too much text.

All rules are row-local built-in expressions, so there is no shuffle and no Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    element_at,
    exists,
    explode_outer,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from topicmill.llm.execution import with_struct_fields

LINE_FAULTS = NAVIGATION, BOILERPLATE, PUNCTUATION = (
    "navigation",
    "boilerplate",
    "punctuation",
)

# Phrases from legal notices, consent banners and placeholder text, and the labels of common site links.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "copyright ©",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
LINK_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "sign in",
    "sign up",
    "log in",
    "contact us",
    "share this",
)

_SYMBOL = "[#*$%&|<>]"
_MENU_SEPARATOR = "[|>»›•·]"
_NOT_A_MARK = "[^#*$%&|<>»›•·!]+"
_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]{0,3}"""


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark otherwise re-evaluates it per element inside a lambda."""
    return transform(array(value), body)[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _count(text: Column, char_pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{char_pattern}+", ""))


def count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once, including their first occurrence."""
    num_ngrams = size(words) - (n - 1)

    def build_ngram(word: Column, i: Column) -> Column:
        return array_join(
            array(word, *(words[i + offset] for offset in range(1, n))), " "
        )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (get(ordered, i - 1).window == entry.window) | (
                get(ordered, i + 1).window == entry.window
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, lit(n))
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        num_repeated = _let(
            _let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < num_ngrams, num_repeated).otherwise(
            0
        )

    return when(
        num_ngrams > 1,
        _let(transform(F.slice(words, 1, num_ngrams), build_ngram), count_from_ngrams),
    ).otherwise(0)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds, with ratios in percent. A line's failure reason is the first rule it matches:

    - navigation: it is a link label, or has two or more menu separators and at least one per four words;
    - boilerplate: it has at most ``notice_words`` words and contains one of ``phrases``;
    - punctuation: it has three or more symbols that make up over ``symbol_percent`` of its characters, or
      three or more exclamation marks and at least one per two words, or it lacks terminal punctuation. A line
      of ``prose_words`` words or more needs no terminal punctuation if a sentence ends inside it.
    """

    min_words: int = 10
    repeat_window: int = 5
    repeat_percent: int = 20
    loss_percent: int = 50
    symbol_percent: int = 10
    notice_words: int = 30
    prose_words: int = 10
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def _fault(
        self, line: Column, words: Column, n_chars: Column, marks: Column
    ) -> Column:
        n_words = size(words)
        n_seps = _count(marks, _MENU_SEPARATOR)
        label = lower(regexp_extract(array_join(words, " "), r"\p{L}(?:.*\p{L})?", 0))
        is_navigation = ((n_seps >= 2) & (4 * n_seps >= n_words)) | (
            (n_words <= 4) & label.isin(*LINK_LABELS)
        )
        phrases = lit(list(self.phrases)).cast("array<string>")
        has_phrase = _let(
            lower(line),
            lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        n_symbols = _count(marks, _SYMBOL)
        n_exclamations = _count(marks, "!")
        is_noisy = (
            (n_symbols >= 3)
            & (100 * n_symbols.cast("bigint") > self.symbol_percent * n_chars)
        ) | ((n_exclamations >= 3) & (2 * n_exclamations >= n_words))
        ends_sentence = element_at(words, -1).rlike(rf"{_SENTENCE_END}\z")
        is_prose = (n_words >= self.prose_words) & line.rlike(rf"{_SENTENCE_END}\s")
        return (
            when(is_navigation, NAVIGATION)
            .when((n_words <= self.notice_words) & has_phrase, BOILERPLATE)
            .when(is_noisy | ~(ends_sentence | is_prose), PUNCTUATION)
        )

    def _lines(self, text: Column) -> Column:
        """Return a struct per non-blank line with its ``words``, ``chars`` and ``symbols`` counts, and ``fault``."""

        def parse_line(line: Column) -> Column:
            words = array_remove(split(regexp_replace(line, r"[\t-\r]", " "), " "), "")
            marks = regexp_replace(line, _NOT_A_MARK, "")
            return struct(
                line.alias("line"), words.alias("words"), marks.alias("marks")
            )

        def classify_line(entry: Column, n_chars: Column) -> Column:
            return struct(
                entry.line.alias("line"),
                entry.words.alias("words"),
                n_chars.alias("chars"),
                _count(entry.marks, _SYMBOL).alias("symbols"),
                self._fault(entry.line, entry.words, n_chars, entry.marks).alias(
                    "fault"
                ),
            )

        def evaluate_line(entry: Column) -> Column:
            return _let(
                length(array_join(entry.words, "")).cast("bigint"),
                lambda n: classify_line(entry, n),
            )

        non_blank = F.filter(
            transform(split(text, "\n"), parse_line),
            lambda entry: size(entry.words) > 0,
        )
        return transform(non_blank, evaluate_line)

    def _measures(self, lines: Column) -> Column:
        def count_removed_lines(fault: str) -> Column:
            return (
                size(F.filter(lines, lambda line: line.fault == fault))
                .cast("bigint")
                .alias(f"n_{fault}_lines")
            )

        def build_metrics(words: Column, valid: Column) -> Column:
            return struct(
                size(words).cast("bigint").alias("n_words"),
                _array_sum(lines.chars).alias("word_chars"),
                _array_sum(lines.symbols).alias("n_symbols"),
                (size(lines) - size(array_distinct(lines.line)))
                .cast("bigint")
                .alias("n_dup_lines"),
                count_repeated_words(words, self.repeat_window).alias("n_repeat_words"),
                *map(count_removed_lines, LINE_FAULTS),
                array_join(valid.line, "\n").alias("clean_text"),
                _array_sum(valid.chars).alias("clean_chars"),
            )

        valid_lines = F.filter(lines, lambda line: line.fault.isNull())
        return _let(
            flatten(lines.words),
            lambda words: _let(valid_lines, lambda valid: build_metrics(words, valid)),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``clean_text`` (the lines that pass), a document-level ``kept`` flag, and the underlying metrics.

        Words are split on ASCII whitespace. Metrics over the original text are ``n_words``, ``word_chars``,
        ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words``. ``base_failed`` flags
        too few words or too many repeated ones. Such a document is rejected, as is one that loses over
        ``loss_percent`` of its word characters. ``clean_chars`` counts the remaining word characters, and
        ``n_<fault>_lines`` counts the removed lines.

        Null and blank texts get zero counts and an empty clean text, and are rejected. A value exactly at a
        threshold passes. Rows are evaluated independently, so duplicate rows get identical results and empty
        input gives empty output.
        """
        text = coalesce(col("text").cast("string"), lit(""))
        # Explode the single-element array so that Spark doesn't recompute the struct for a filter on one of its fields.
        metrics_df = with_struct_fields(
            docs, explode_outer(transform(array(self._lines(text)), self._measures))
        )
        is_repetitive = 100 * col("n_repeat_words") > self.repeat_percent * col(
            "n_words"
        )
        base_failed = (col("n_words") < self.min_words) | is_repetitive
        is_loss_ok = 100 * (
            col("word_chars") - col("clean_chars")
        ) <= self.loss_percent * col("word_chars")
        return metrics_df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & is_loss_ok}
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass, with their original columns and failing lines removed from ``text``."""
        valid_df = self.apply(docs.select("text", struct("*").alias("row"))).filter(
            "kept"
        )
        return valid_df.select(
            col("row").withField("text", col("clean_text")).alias("row")
        ).select("row.*")
