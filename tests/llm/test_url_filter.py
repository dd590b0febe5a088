import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, read_rows
from topicmill.llm import execution
from topicmill.llm.queries import URL_RULES, url_verdicts
from topicmill.llm.url_filter import (
    RULE_SCHEMA,
    extract_alias_links,
    candidate_scopes,
    apply_url_rules,
)
from topicmill.operators.relational import create_local_df
from topicmill.runtime import MAX_LOOKUP_BYTES

# All URLs and pages in this module are synthetic test data.


def run_url_filter(spark, urls, links=(), rules=URL_RULES):
    pages = with_conflicting_columns(
        create_local_df(spark, [(url,) for url in urls], "url string")
    )
    links = create_local_df(spark, links, "url string, target string")
    return apply_url_rules(pages, create_local_df(spark, rules, RULE_SCHEMA), links)


def test_rules_handle_edge_case_urls(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        ("http://A.Ü.NET/X?q#f", "a.Ü.net", "/X", "net/", "block"),
        ("http://b.net?u=http://c.org/fr/", "b.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "x://w.example.net/en/1",
            "w.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "x://w.example.net/en/1",
            "w.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("x://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
        ("x://example.net/EN/\n", "example.net", "/EN/\n", "net/", "block"),
        ("x://tie.org/fr/", "tie.org", "/fr/", "org/fr/", "allow"),
        (f"x://{long_host}/", long_host, "/", "net/", "block"),
    ]
    rules = [*URL_RULES, ("ORG", "/fr/", "block"), (None, "/", "block")]
    result_df = run_url_filter(spark, [case[0] for case in cases], rules=rules)
    assert_same_rows(
        result_df.filter(col("_salt") == "mine").select(
            "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_many_rules_for_one_host(spark, set_conf, broadcast_bytes):
    set_conf(MAX_LOOKUP_BYTES, broadcast_bytes)
    rules = [
        *(("pages.io", f"/u{user}/", "block") for user in range(0, 40, 2)),
        ("pages.io", "/u4/ok", "allow"),
    ]
    expected = [
        *(
            (f"http://w.pages.io/u{user}/a", f"pages.io/u{user}/", "block")
            for user in range(0, 40, 2)
        ),
        *((f"http://w.pages.io/u{user}/a", None, "allow") for user in range(1, 40, 2)),
        ("http://pages.io/u4/okay", "pages.io/u4/ok", "allow"),
        ("http://pages.io/u4", None, "allow"),
    ]
    assert_same_rows(
        run_url_filter(spark, [row[0] for row in expected], rules=rules).select(
            "url", "rule", "verdict"
        ),
        expected,
    )


def test_candidate_scopes_are_limited_to_matching_prefixes(spark):
    scopes = spark.range(10_000).selectExpr(
        "struct('pages.io' AS domain, concat('/u', id) AS prefix) AS scope"
    )
    candidates = candidate_scopes(
        create_local_df(spark, [("http://pages.io/u123",)], "url string"), scopes
    )
    assert_same_rows(
        candidates.select("scope.prefix"), [("/u1",), ("/u12",), ("/u123",)]
    )


def test_blocks_propagate_to_aliases_except_allowlisted_urls(spark):
    links = [
        *(
            (f"http://hop{hop}.io/", f"https://HOP{hop + 1}.io:443#top")
            for hop in range(6)
        ),
        ("http://hop6.io/", "http://uncrawled.net/"),
        ("http://spam.net/", "http://mirror.io/"),
        ("http://good.org/fr/", "http://mirror.io/"),
        ("http://fan.io/", "http://good.org/fr/"),
        ("http://loop.io/", "http://loop.io/"),
        ("http://loop.io/", "http://other.org/fr/"),
        ("http://loop.io/", None),
        (None, "http://spam.net/"),
    ]
    blocked = [
        "http://hop0.io/",
        "http://hop3.io/",
        "http://spam.net/",
        "http://mirror.io/",
        "http://fan.io/",
    ]
    allowed = ["http://good.org/fr/", "http://loop.io/", "http://hop0.io/?page=2"]
    expected = [(url, "block") for url in blocked] + [(url, "allow") for url in allowed]
    assert_same_rows(
        run_url_filter(spark, blocked + allowed, links).select("url", "verdict"),
        expected,
    )


def test_extracts_and_resolves_alias_links(spark):
    cases = {
        '<link rel="canonical" href="http://t.io/?a=1&amp;b=2">': "http://t.io/?a=1&b=2",
        "<LINK HREF='//t.io/x'\nREL=canonical>": "https://t.io/x",
        '<link rel="canonical" href="/top/"/>': "https://s.io/top/",
        '<link rel="canonical" href="../up/./c">': "https://s.io/a/up/c",
        '<link rel="canonical" href="?p=1">': "https://s.io/a/b/c?p=1",
        '<meta content="0; URL=next" http-equiv="Refresh">': "https://s.io/a/b/next",
        '<link rel="stylesheet" href="/s.css"><meta http-equiv="refresh" content="5">': None,
        '<!-- <link rel="canonical" href="/old"> --><script>"<link rel=canonical href=/s>"</script>': None,
        "<link " * 100_000: None,
        None: None,
    }
    pages = create_local_df(
        spark,
        [("https://s.io/a/b/c?q", html) for html in cases],
        "url string, html string",
    )
    assert_same_rows(
        extract_alias_links(pages).select("target"),
        [(target,) for target in cases.values() if target],
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, [], rules=[]).collect() == []
    assert (
        extract_alias_links(
            create_local_df(spark, [], "url string, html string")
        ).collect()
        == []
    )


def reference_rule_match(url):
    """Return the URL's host, path, longest matching rule and verdict."""
    host, slash, rest = url.split("://")[1].split("?")[0].split("#")[0].partition("/")
    matches = [
        (len(domain + prefix), domain + prefix, verdict)
        for domain, prefix, verdict in URL_RULES
        if f".{host}".lower().endswith(f".{domain}")
        and (slash + rest).startswith(prefix)
    ]
    return host.lower(), slash + rest, *max(matches, default=(0, None, "allow"))[1:]


def test_block_propagation_matches_flood_fill_on_chains_and_hubs(
    spark, set_conf, monkeypatch, tmp_path
):
    monkeypatch.setattr(execution, "ROWS_PER_SALT", 20)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(0)
    hosts = ["a.io/"] * 20 + ["spam.net/", "good.org/fr/", "example.net/en/"]
    urls = [
        f"http://{rng.choice(hosts) if page_id >= 180 else 'a.io/'}{page_id}"
        for page_id in range(300)
    ]
    targets = [
        *urls[1:30],
        "http://unseen.net/",
        *urls[31:60],
        urls[59],
        *[urls[0]] * 60,
        *[urls[179]] * 60,
    ]
    targets += [rng.choice(urls[page_id // 6 * 6 :][:6]) for page_id in range(180, 300)]
    tags = [
        '<link rel="canonical" href="{}">',
        '<meta http-equiv="refresh" content="0; url={}">',
    ]
    pages = [
        (page_id, url, rng.choice(tags).format(target))
        for page_id, (url, target) in enumerate(zip(urls, targets))
    ]
    pages_df = create_local_df(
        spark, rng.sample(pages, 300), "page_id bigint, url string, html string"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    visited = {url for url in urls + targets if reference_rule_match(url)[3] == "block"}
    while (
        frontier := {
            node
            for edge in zip(urls, targets)
            if visited.intersection(edge)
            for node in edge
        }
        - visited
    ):
        visited |= frontier
    blocked_aliases = {url for url in visited if reference_rule_match(url)[2] is None}
    assert {urls[0], urls[100]} <= blocked_aliases and not {
        urls[40],
        urls[150],
    } & blocked_aliases
    assert any(
        reference_rule_match(url)[3] == "allow" for url in visited - blocked_aliases
    )
    expected = [
        (page_id, *reference_rule_match(url)) for page_id, url in enumerate(urls)
    ]
    expected = [
        (*row[:4], "block") if url in blocked_aliases else row
        for url, row in zip(urls, expected)
    ]
    assert_same_rows(url_verdicts(spark, str(tmp_path)), expected)


def test_sample_pages_match_reference(spark, sample_dir):
    expected = [
        (page["page_id"], *reference_rule_match(page["url"]))
        for page in read_rows(sample_dir, "pages")
    ]
    assert_same_rows(url_verdicts(spark, sample_dir), expected)
