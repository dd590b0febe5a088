"""Word lists that PII labelers use to look up spans. They affect label votes, but never candidate generation."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, trim

from topicmill.operators.relational import create_local_df
from topicmill.runtime import MAX_LOOKUP_BYTES, get_size_limit

GAZETTEER_SCHEMA = "gazetteer string, entry string"

# Approximate per-entry overhead in a set, excluding the entry's characters.
_ENTRY_BYTES = 80


def _entries(text: str) -> frozenset[str]:
    return frozenset(text.casefold().split())


@dataclass(frozen=True)
class Gazetteers:
    """Case-insensitive sets of single words or prefixes.

    The defaults are a starting point: common English, French, German and Spanish words, plus public prefixes and
    codes. ``ordinary_words`` lists common false positives that appear where a name or password is expected.
    """

    given_names: frozenset[str] = _entries(
        "James John Robert Michael David William Thomas Daniel Paul Peter Mary Jennifer Linda Elizabeth Susan Sarah "
        "Emma Laura Jane Jean Pierre Michel Marie Sophie Hans Klaus Stefan Anna Petra Carlos Juan Luis Antonio Maria "
        "Carmen"
    )
    family_names: frozenset[str] = _entries(
        "Smith Johnson Williams Brown Jones Miller Davis Wilson Taylor Martin Bernard Dubois Durand Moreau Müller "
        "Schmidt Schneider Fischer Weber García Garcia Rodríguez González Fernández López Martínez"
    )
    ordinary_words: frozenset[str] = _entries(
        "the a an our your my this that all and dear sir sirs madam mr mrs ms miss dr prof doctor president editor "
        "customer customers reader readers friend friends colleague colleagues member members user users team staff "
        "diary valued le la les der die das el los required optional needed missing invalid incorrect expired "
        "unknown hidden disabled enabled protected forgotten default string password secret"
    )
    key_prefixes: frozenset[str] = _entries(
        "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
    )
    card_issuers: frozenset[str] = _entries(
        "4 22 23 24 25 26 27 34 37 51 52 53 54 55 65 6011"
    )
    iban_countries: frozenset[str] = _entries(
        "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
    )
    top_level_domains: frozenset[str] = _entries("com org net edu gov io de fr es uk")

    @classmethod
    def empty(cls) -> "Gazetteers":
        return cls(**dict.fromkeys(vars(cls()), frozenset()))

    def extended(self, df: DataFrame) -> "Gazetteers":
        """Return a copy with each ``entry`` in ``df`` added to the list named by its ``gazetteer`` column.

        Null, blank and duplicate entries are ignored. The lists become part of a model held by every worker, so
        input above the session's broadcast size limit raises ``ValueError``, as does an unknown gazetteer name.
        """
        entries_df = df.select(
            "gazetteer", trim(col("entry").cast("string")).alias("entry")
        )
        entries_df = entries_df.filter("entry != ''").distinct()
        size = (
            entries_df.agg(F.sum(octet_length("entry") + _ENTRY_BYTES)).first()[0] or 0
        )
        if size > get_size_limit(df.sparkSession, MAX_LOOKUP_BYTES):
            raise ValueError(
                f"the gazetteers take {size} bytes; raise {MAX_LOOKUP_BYTES} if workers have the memory"
            )
        gazetteers = {name: set(entries) for name, entries in vars(self).items()}
        for name, entry in zip(*entries_df.toArrow().to_pydict().values()):
            if name not in gazetteers:
                raise ValueError(
                    f"there is no gazetteer {name!r}, only {', '.join(gazetteers)}"
                )
            gazetteers[name].add(entry.casefold())
        return replace(
            self, **{name: frozenset(entries) for name, entries in gazetteers.items()}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return all entries as a DataFrame with the schema that ``extended`` expects."""
        rows = (
            (name, entry) for name, entries in vars(self).items() for entry in entries
        )
        return create_local_df(spark, rows, GAZETTEER_SCHEMA)


def is_listed(terms: Iterable[str], gazetteer: frozenset[str]) -> bool:
    """Check whether the gazetteer contains any of ``terms``, ignoring case."""
    return any(term.casefold() in gazetteer for term in terms)
