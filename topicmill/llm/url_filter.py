"""URL block and allow rules, with blocks propagated to aliases through redirects and canonical links."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from topicmill.llm.components import connected_components
from topicmill.llm.execution import quoted_columns, salted_join, materialize
from topicmill.operators.relational import skew_safe_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^\s"']+)"""
# DNS limits a name to this many labels, so no rule can have more.
_MAX_LABELS = 127


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def url_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; empty without ``://``."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL by dropping its scheme, default port and fragment. Return null if it has no host."""
    host = nullif(regexp_replace(url_host(url), r":(80|443)\z", ""), lit(""))
    return concat(
        host, regexp_replace(url_path(url), r"\A\z", "/"), _extract_url_part(url, 3)
    )


def _resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""
    scheme, link_path = substring_index(base, "://", 1), regexp_extract(
        link, "^[^?#]*", 0
    )
    path = (
        when(link_path == "", url_path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(
            concat(regexp_replace(url_path(base), r"/[^/]*\z", ""), lit("/"), link_path)
        )
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")
    resolved = concat(
        url_host(base),
        aggregate(segments, lit(""), apply_segment),
        regexp_extract(link, "[?#].*", 0),
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(scheme, lit(":"), link))
        .otherwise(concat(scheme, lit("://"), resolved))
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return the ``url`` and absolute ``target`` of each canonical link and meta refresh in the pages' ``html``.

    The full page is searched regardless of length, excluding comments and scripts. Null or empty HTML yields
    no links, and a relative link on a page without a URL has a null target. Duplicate rows and tags each
    produce a link, other columns are ignored, and empty input yields an empty result.
    """
    tags = pages.select(
        "url",
        explode_outer(regexp_extract_all("html", lit(_HTML_TAG_PATTERN))).alias("tag"),
    )
    link = concat(
        regexp_extract("tag", _CANONICAL_LINK_PATTERN, 1),
        regexp_extract("tag", _META_REFRESH_PATTERN, 1),
    )
    links = tags.select(
        "url", replace(link, lit("&amp;"), lit("&")).alias("link")
    ).filter("link != ''")
    return links.select("url", _resolve_url(col("url"), col("link")).alias("target"))


def _rules_by_scope(rules: DataFrame) -> DataFrame:
    """Deduplicate rules to one ``verdict`` per ``scope`` (``domain``, ``prefix``). Conflicts resolve to allow."""
    scope = struct(
        _lower_ascii(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    verdict = verdict.otherwise(
        raise_error(lit("a rule's verdict must be allow or block"))
    )
    merged_verdict = when(bool_or(verdict == ALLOW), ALLOW).otherwise(BLOCK)
    return (
        rules.filter("host != ''")
        .groupBy(scope.alias("scope"))
        .agg(merged_verdict.alias("verdict"))
    )


def candidate_scopes(urls: DataFrame, scopes: DataFrame) -> DataFrame:
    """Generate each ``url``'s candidate ``scope`` keys for a join with ``scopes``.

    Paths are truncated only at the prefix lengths defined for the URL's domains. This yields at most one
    row per domain and path character, regardless of how many rules a domain has.
    """
    parts = urls.select(
        "url", url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    depths = f"sequence(1, least(size(split(host, '[.]')), {_MAX_LABELS}))"
    suffixes = f"transform({depths}, n -> substring_index(host, '.', -n))"
    domains = parts.selectExpr("url", "path", f"explode({suffixes}) AS domain")
    prefix_lengths = scopes.groupBy("scope.domain").agg(
        collect_set(length("scope.prefix")).alias("cuts")
    )
    prefixes = skew_safe_join(
        domains, prefix_lengths, "domain", "url", "inner"
    ).selectExpr(
        "url",
        "domain",
        "explode(transform(filter(cuts, n -> n <= length(path)), n -> left(path, n))) AS prefix",
    )
    return prefixes.select("url", struct("domain", "prefix").alias("scope"))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``verdict`` for each of the distinct URLs; null if none matches."""
    rules = _rules_by_scope(rules)
    matches = skew_safe_join(
        candidate_scopes(urls, rules), rules, "scope", "url", "inner"
    )
    matches = matches.withColumn("rule", concat("scope.domain", "scope.prefix"))
    precedence = struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("best"))
    return urls.join(best_matches, "url", "left").select(
        "url", "best.rule", "best.verdict"
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule`` and ``verdict`` for each row's ``url``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest match takes precedence, and ties resolve to allow. ``links`` (``url``, ``target``) come from
    ``extract_alias_links`` or a crawler's redirect log, and are undirected edges that group URLs into connected
    components. A URL with no matching rule is blocked if any URL in its component is blocked, crawled or not,
    and allowed otherwise. An allow rule exempts the URLs it matches but not their aliases, so a page can't
    bypass a block by linking to a trusted page.

    Null URLs and URLs without ``://`` get an empty host and path and are allowed. Duplicate rows get the
    same verdict, rules without a host and links with a null endpoint are ignored, and any input may be empty.
    Long URLs are not truncated, and link chains may be of any length.
    """
    links = materialize(links.select("url", "target").dropna(), "links")
    components = connected_components(
        links.select(_normalize_url(col("url")), _normalize_url(col("target")))
    )
    urls = pages.select(col("url").cast("string")).union(
        links.select(explode(array("url", "target")))
    )
    matches = materialize(
        _match_rules(urls.dropna().distinct(), rules).withColumn(
            "node", _normalize_url(col("url"))
        ),
        "rules",
    )
    matches = salted_join(matches, components, "node", "left").withColumn(
        "component", coalesce("component", "node", "url")
    )
    matches = materialize(matches.drop("node"), "classes")

    blocked = (
        matches.filter(col("verdict") == BLOCK)
        .select("component", col("verdict").alias("inherited"))
        .distinct()
    )
    verdicts = salted_join(matches, blocked, "component", "left").selectExpr(
        "url", "rule", "coalesce(verdict, inherited) AS verdict"
    )
    pages = pages.drop("host", "path", "rule", "verdict")
    return salted_join(pages, verdicts, "url", "left").select(
        *quoted_columns(pages),
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        "rule",
        coalesce("verdict", lit(ALLOW)).alias("verdict"),
    )
