"""Fill-in-the-middle (FIM) examples: move a random span of a text to the end so that a model learns to infill.

A text is a sequence of units, counted with ``regexp_count``. A hash of the ID selects two split points, which
define a per-row pattern, ``(unit{a})(unit{b-a})(rest)``. A single match captures all three parts, and the
replacement reorders them. The quantifiers are possessive, so matching never backtracks and stack usage
does not grow with text length. The transform uses only built-in expressions and requires no shuffle.
"""

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from topicmill.llm.execution import unique_column_name

# Patterns for a single unit. Each matches at least one character at any position except the end of the text.
WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
LINE_PATTERN = r"[^\n]++\n?+|\n"
CHARACTER_PATTERN = r"(?s:.)"

PLAIN = "plain"
PARTS = ("prefix", "middle", "suffix")
# The order of the parts in each FIM format.
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


def _can_overlap(left: str, right: str) -> bool:
    return any(
        left.endswith(right[:size]) for size in range(1, min(len(left), len(right)))
    )


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``rate`` percent of texts, using the suffix-first format for ``spm_rate`` percent of those.

    ``sentinels`` mark the prefix, middle and suffix. Change ``seed`` to resample split points, e.g. for a new epoch.
    """

    rate: int = 50
    spm_rate: int = 80
    seed: int = 42
    unit: str = WORD
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if not (0 <= self.rate <= 100 and 0 <= self.spm_rate <= 100):
            raise ValueError("rate and spm_rate are percentages")
        has_nested = any(
            inner in outer for inner, outer in itertools.permutations(self.sentinels, 2)
        )
        if has_nested or any(
            itertools.starmap(_can_overlap, itertools.product(self.sentinels, repeat=2))
        ):
            raise ValueError(
                "sentinels must not contain or overlap one another, or outputs could not be restored"
            )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``n_units``, ``form`` (plain, psm or spm) and ``output``, computed from each row's full ``text``.

        Texts that are null, empty or contain a sentinel stay plain, and nulls become empty. Equal split points give
        an empty middle. Sampling depends only on the seed and ``doc_id``, so duplicate rows get the same output. A
        null ID is treated as empty. Runtime is linear in text length, and empty input produces an empty result.
        Other columns pass through, except that those sharing an output column's name are overwritten.
        """
        text = coalesce(col("text").cast("string"), lit(""))
        digest_col = unique_column_name("digest", docs)
        hash_key = concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string"))
        num_units = regexp_count(text, lit(self.unit)).cast("bigint")
        random_ints = [
            conv(substring(digest_col, 1 + 8 * i, 8), 16, 10).cast("bigint")
            for i in range(4)
        ]

        contains_sentinel = greatest(
            *(text.contains(sentinel) for sentinel in self.sentinels)
        )
        is_plain = (
            (random_ints[2] % 100 >= self.rate) | (text == "") | contains_sentinel
        )
        form = (
            when(is_plain, PLAIN)
            .when(random_ints[3] % 100 < self.spm_rate, "spm")
            .otherwise("psm")
        )

        split_points = [value % (col("n_units") + 1) for value in random_ints[:2]]
        template = when(col("form") == "spm", self._template("spm")).otherwise(
            self._template("psm")
        )
        fim_text = regexp_replace(
            text, self._pattern(least(*split_points), greatest(*split_points)), template
        )
        prepared_df = docs.withColumns(
            {digest_col: sha2(hash_key, 256), "n_units": num_units}
        ).withColumn("form", form)
        return prepared_df.withColumn(
            "output", when(col("form") == PLAIN, text).otherwise(fim_text)
        ).drop(digest_col)

    def part(self, name: str) -> Column:
        """Extract the prefix, middle or suffix from ``output`` based on ``form``. Returns null for plain texts."""

        def extract_part(layout: tuple[str, ...]) -> Column:
            after_sentinel = substring_index("output", self._sentinel(name), -1)
            next_parts = layout[layout.index(name) + 1 :]
            return (
                substring_index(after_sentinel, self._sentinel(next_parts[0]), 1)
                if next_parts
                else after_sentinel
            )

        return coalesce(
            *(
                when(col("form") == form, extract_part(layout))
                for form, layout in LAYOUTS.items()
            )
        )

    def restored(self) -> Column:
        """Reconstruct the exact original text using only ``output`` and ``form``."""
        return when(col("form") == PLAIN, col("output")).otherwise(
            concat(*map(self.part, PARTS))
        )

    def _sentinel(self, part: str) -> str:
        return self.sentinels[PARTS.index(part)]

    def _pattern(self, prefix_end: Column, middle_end: Column) -> Column:
        def build_group(num_units: Column) -> Column:
            return concat(
                lit(f"((?:{self.unit}){{"), num_units.cast("string"), lit("}+)")
            )

        return concat(
            lit(r"\A"),
            build_group(prefix_end),
            build_group(middle_end - prefix_end),
            lit("((?s:.*+))"),
        )

    def _template(self, form: str) -> str:
        escaped_sentinels = {
            part: re.sub(r"(\W|\d)", r"\\\1", self._sentinel(part)) for part in PARTS
        }
        return "".join(
            f"{escaped_sentinels[part]}${PARTS.index(part) + 1}"
            for part in LAYOUTS[form]
        )
