import base64
import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, rand, timestamp_seconds

from tests.llm.support import EDGE_CASE_ROWS, run_duckdb_query, with_conflicting_columns
from tests.support import assert_same_rows
from topicmill.llm import execution, warc
from topicmill.llm.queries import archived_pages
from topicmill.llm.queries_sql import ARCHIVED_PAGES
from topicmill.llm.warc import NO_DATE, NO_URL, Archives, write_archives
from topicmill.llm.warc_records import CorruptArchiveError, parse_records
from topicmill.operators.relational import create_local_df
from topicmill.runtime import MAX_LOOKUP_BYTES

# All pages and records in this module are synthetic. The last page mimics the start of a WARC record.
PAGES = [
    *EDGE_CASE_ROWS,
    *((page_id, "hot") for page_id in range(60, 20, -1)),
    (None, "hot"),
    (70, "\r\n\r\nWARC/1.1\r\n"),
]


def make_pages(spark, rows):
    rows = [(page_id, f"https://example.org/{page_id}", html) for page_id, html in rows]
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string, html string")
    )


def sha1_base32(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def reference_records(archive_dir):
    """Yield each record's headers and content block, splitting on gzip members instead of using Content-Length."""
    for path in sorted(Path(archive_dir).glob("*.warc.gz")):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(31)
            raw_headers, _, block = decompressor.decompress(data).partition(b"\r\n\r\n")
            (version, *lines), data = (
                raw_headers.decode().split("\r\n"),
                decompressor.unused_data,
            )
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
            yield dict(line.split(": ", 1) for line in lines), block[:-4]


def reference_outcomes(rows, min_bytes):
    originals = {}
    for page_id, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        is_revisit = payload in originals and len(payload) >= min_bytes
        outcome = ("revisit", originals[payload]) if is_revisit else ("response", None)
        originals.setdefault(payload, page_id)
        yield page_id, len(payload), sha1_base32(payload), *outcome


def select_outcomes(archives):
    columns = "page_id", "payload_bytes", "payload_digest", "record_type"
    return archives.resolved().select(
        *columns, col("original.page_id").alias("refers_to")
    )


def make_warc_record(record_type, record_id, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:x:{record_id}>",
        *headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize(("min_bytes", "broadcast_bytes"), [(0, 0), (4, 1 << 20)])
def test_edge_case_pages_are_deduplicated_and_round_trip(
    spark, tmp_path, set_conf, monkeypatch, min_bytes, broadcast_bytes
):
    set_conf(MAX_LOOKUP_BYTES, broadcast_bytes)
    monkeypatch.setattr(execution, "ROWS_PER_SALT", 8)
    raw = write_archives(
        make_pages(spark, PAGES), str(tmp_path / "raw files"), archive_bytes=8000
    )
    archives = raw.deduplicate(str(tmp_path / "once"), min_bytes)
    assert len(raw.names) == len(archives.names) > 3
    assert_same_rows(select_outcomes(archives), reference_outcomes(PAGES, min_bytes))
    payloads = [(page_id, (html or "").encode()) for page_id, html in PAGES]
    assert_same_rows(archives.pages().select("page_id", "payload"), payloads)

    records = list(reference_records(tmp_path / "once"))
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(PAGES) + len(archives.names)
    assert headers_by_id.keys().isdisjoint(
        headers["WARC-Record-ID"]
        for headers, _ in reference_records(tmp_path / "raw files")
    )
    for headers, block in records:
        assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{sha1_base32(block)}",
        )
        assert (
            headers_by_id[headers.get("WARC-Warcinfo-ID", headers["WARC-Record-ID"])][
                "WARC-Type"
            ]
            == "warcinfo"
        )
        if headers["WARC-Type"] == "revisit":
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert (
                original["WARC-Type"] == "response"
                and block.index(b"\r\n\r\n") == len(block) - 4
            )
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]


def test_url_and_date_headers_are_sanitized(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", 86_399),
        (3, "http://é.example/a b\r\nWARC-Type: revisit", 1_700_000_000),
    ]
    pages = create_local_df(
        spark, rows, "page_id bigint, url string, at bigint"
    ).withColumn("html", lit("x"))
    records = write_archives(pages, str(tmp_path), timestamp_seconds("at")).records()
    escaped_url = "http://é.example/a%20b%0D%0AWARC-Type:%20revisit"
    expected = [
        (NO_URL, NO_DATE),
        (NO_URL, "1970-01-01T23:59:59Z"),
        (escaped_url, "2023-11-14T22:13:20Z"),
    ]
    assert_same_rows(
        records.filter("record_type = 'response'").select("url", "date"), expected
    )


def test_resolves_crawler_revisits_and_rewrites_references(spark, tmp_path):
    body = b"HTTP/1.0 200 OK\nServer: x\n\nbody"
    later = make_warc_record(
        "response",
        "later",
        body,
        "WARC-Date: 2024-02-01T00:00:00Z",
        "WARC-Target-URI: later",
    )
    first = make_warc_record(
        "response",
        "first",
        body,
        "WARC-Date: 2024-01-01T00:00:00Z",
        "WARC-Target-URI:\r\n first",
    )
    others = [
        make_warc_record(
            "request",
            "ask",
            b"GET /",
            "WARC-Concurrent-To: <urn:x:later>",
            "WARC-Target-URI: ask",
        ),
        make_warc_record(
            "revisit",
            "again",
            b"",
            f"WARC-Payload-Digest: sha1:{sha1_base32(b'body')}",
            "WARC-Target-URI: again",
        ),
        make_warc_record(
            "revisit",
            "lost",
            b"",
            "WARC-Payload-Digest: sha1:A",
            "WARC-Refers-To: <old>",
            "WARC-Target-URI: lost",
        ),
    ]
    (tmp_path / "a.warc").write_bytes(later + b"".join(others) + first)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_warc_record("warcinfo", "info", b"") + first)
    )
    archives = Archives.open(spark, str(tmp_path)).deduplicate(str(tmp_path / "once"))
    expected = [
        ("later", b"body"),
        ("again", b"body"),
        ("lost", None),
        ("first", b"body"),
        ("first", b"body"),
    ]
    assert_same_rows(archives.pages().select("url", "payload"), expected)

    _, later, request, revisit, orphan, first, _, duplicate = (
        headers for headers, _ in reference_records(tmp_path / "once")
    )
    assert {headers["WARC-Refers-To"] for headers in (later, revisit, duplicate)} == {
        first["WARC-Record-ID"]
    }
    assert (
        request["WARC-Concurrent-To"] == later["WARC-Record-ID"]
        and orphan["WARC-Refers-To"] == "<old>"
    )
    assert duplicate["WARC-Record-ID"] != first["WARC-Record-ID"]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_resolves_revisits_without_base32_sha1_digest(
    spark, tmp_path, set_conf, broadcast_bytes
):
    set_conf(MAX_LOOKUP_BYTES, broadcast_bytes)
    date = "2024-02-01T00:00:00Z"
    sha256_header = f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'body').hexdigest()}"
    responses = [
        ("first", "first", b"body"),
        ("later", "later", b"body"),
        ("twin", "a", b"a"),
        ("twin", "b", b"b"),
    ]
    revisits = {
        "hex": (
            b"body",
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'body').hexdigest()}",
        ),
        "by-id": (b"body", sha256_header, "WARC-Refers-To: <urn:x:later>"),
        "by-capture": (
            b"body",
            sha256_header,
            "WARC-Refers-To-Target-URI: later",
            f"WARC-Refers-To-Date: {date}",
        ),
        "later": (b"body", f"WARC-Refers-To-Date: {date}"),
        "unmodified": (b"body", "WARC-Refers-To: <urn:x:first>", f"Page-ID: {2**63}"),
        "ambiguous": (None, "WARC-Refers-To: <urn:x:twin>"),
        "elsewhere": (None, sha256_header, "WARC-Refers-To: <urn:x:absent>"),
        "nameless": (None,),
    }
    response_records = (
        make_warc_record(
            "response", *row[::2], f"WARC-Date: {date}", f"WARC-Target-URI: {row[1]}"
        )
        for row in responses
    )
    revisit_records = (
        make_warc_record(
            "revisit",
            f"again-{url}",
            b"",
            f"WARC-Target-URI: {url}",
            *revisits[url][1:],
        )
        for url in revisits
    )
    (tmp_path / "a.warc").write_bytes(b"".join(response_records))
    (tmp_path / "b.warc").write_bytes(b"".join(revisit_records))
    archives = Archives.open(spark, str(tmp_path)).deduplicate(str(tmp_path / "once"))
    expected = [
        *(row[1:] for row in responses),
        *((url, row[0]) for url, row in revisits.items()),
    ]
    assert_same_rows(archives.pages().select("url", "payload"), expected)

    _, first, *others = (headers for headers, _ in reference_records(tmp_path / "once"))
    targets = [headers.get("WARC-Refers-To") for headers in others[-len(revisits) :]]
    assert targets == [
        *[first["WARC-Record-ID"]] * 5,
        "<urn:x:twin>",
        "<urn:x:absent>",
        None,
    ]


def test_digest_collision_preserves_distinct_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "sha1_of", lambda data: "CLASH")
    raw = write_archives(
        make_pages(spark, [(1, "a"), (2, "b"), (3, "a")]), str(tmp_path / "raw")
    )
    records = raw.deduplicate(str(tmp_path / "once")).records(payloads=True)
    assert_same_rows(
        records.select("page_id", "payload"), [(1, b"a"), (2, b"b"), (3, None)]
    )


def test_empty_table(spark, tmp_path):
    archives = write_archives(make_pages(spark, []), str(tmp_path / "raw")).deduplicate(
        str(tmp_path / "once")
    )
    assert archives.names == [] and archives.resolved().collect() == []


def test_failed_write_leaves_no_files_and_can_be_retried(spark, tmp_path):
    pages = make_pages(spark, PAGES[:5]).repartition(1)
    with pytest.raises(PySparkException, match="stopped"):
        write_archives(
            pages.filter(assert_true(rand() > 1, "stopped").isNull()), str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []
    assert write_archives(pages, str(tmp_path)).records().count() == 5
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_resumed_deduplication_writes_only_missing_archives(
    spark, tmp_path, monkeypatch
):
    def make_archives(rows, name):
        return write_archives(
            make_pages(spark, rows), str(tmp_path / name), archive_bytes=2000
        )

    def read_archive_bytes(name):
        return {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("*.warc.gz")
        }

    rows = [(page_id, "abc"[page_id % 3]) for page_id in range(30)]
    output_dir = tmp_path / "resumed"
    raw = make_archives(rows, "raw")
    write_file = warc._write_file
    last_archive = raw.deduplicate(str(tmp_path / "unbroken")).names[-1]

    def write_and_fail_on_last(file, name, records, level):
        write_file(file, name, records, level)
        if name == last_archive:
            raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(warc, "_write_file", write_and_fail_on_last)
        raw.deduplicate(str(output_dir))
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in output_dir.glob("*.warc.gz")
    }
    assert 0 < len(completed_mtimes) < len(raw.names)
    with pytest.raises(FileNotFoundError):
        Archives.open(spark, str(output_dir))
    for source, min_bytes in (raw, 2), (
        make_archives([*rows[:-1], (29, "d")], "edited"),
        0,
    ):
        with pytest.raises(ValueError, match="other records or settings"):
            source.deduplicate(str(output_dir), min_bytes)

    make_archives(rows, "written again").deduplicate(str(output_dir))
    assert read_archive_bytes("resumed") == read_archive_bytes("unbroken")
    assert completed_mtimes == {
        path: path.stat().st_mtime_ns for path in completed_mtimes
    }
    with pytest.raises(FileExistsError):
        raw.deduplicate(str(output_dir))


def test_rejects_incomplete_inaccessible_and_corrupt_archives(spark, tmp_path):
    with pytest.raises(ValueError, match="tasks can't open"):
        write_archives(make_pages(spark, []), "nowhere://bucket/crawl")
    # These records are intentionally corrupted.
    record = make_warc_record("response", "cut", bytes(range(256)))
    for data in (record[:-9], record[:40], b"<html>"):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(data)))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-30])
    with pytest.raises(PySparkException, match="cut.warc.gz can't be read"):
        Archives.open(spark, str(tmp_path)).records().count()
    (tmp_path / warc.STARTED).touch()
    with pytest.raises(FileNotFoundError):
        Archives.open(spark, str(tmp_path))


def test_sample_pages_match_duckdb(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir),
        run_duckdb_query(ARCHIVED_PAGES, sample_dir, "pages"),
    )
