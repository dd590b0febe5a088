"""Read, write and deduplicate web archives (WARC).

Deduplication shuffles only headers, never payloads. Headers are grouped by payload digest to find each
payload's original response, which is joined to every other record with that digest. The resulting decisions
are partitioned by archive, and the task copying each archive rewrites duplicates as revisit records while
streaming. Output depends only on the input and settings, so an interrupted job resumes with the missing archives.
"""

import gzip
import hashlib
import io
import itertools
import json
import re
import uuid
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_format,
    explode,
    expr,
    lit,
    make_dt_interval,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from topicmill.llm.arrays import SLICE_BYTES
from topicmill.llm.execution import (
    broadcast_or_salted_join,
    map_batches,
    own_steps,
    materialize,
)
from topicmill.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    INFO,
    RESPONSE,
    REVISIT,
    CorruptArchiveError,
    Record,
    normalize_digest,
    parse_records,
    record_id,
    sha1_of,
)
from topicmill.operators.relational import create_local_df
from topicmill.sources.filesystem import FileSystem
from topicmill.sources.task_files import TaskFolder, draft_folder

# WARC requires a URL and a timestamp for every capture. These are placeholders for missing values.
NO_URL = "about:invalid"
NO_DATE = "1970-01-01T00:00:00Z"
# Marker files indicating that a write to a folder has started and that it has completed.
STARTED, FINISHED = "_STARTED", "_SUCCESS"

HEADER_SCHEMA = (
    "archive int, place bigint, record_id string, record_type string, page_id bigint, url string, date string, "
    "refers_to_id string, refers_to_capture string, payload_digest string, payload_bytes bigint, fingerprint bigint"
)
_ORIGINAL_RECORD_COLUMNS = (
    "page_id",
    "date",
    "archive",
    "place",
    "record_id",
    "url",
    "payload_bytes",
    "fingerprint",
)
# Fields that contain a record ID and must be updated when IDs are regenerated.
_ID_FIELDS = (
    "warc-record-id",
    "warc-concurrent-to",
    "warc-refers-to",
    "warc-segment-origin-id",
)
# Approximate header size per record, so that empty payloads still count toward archive and batch size limits.
_FIELD_BYTES = 512

# Yields the name and records of each archive a task should write.
_ArchiveGenerator = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[str, Iterable[Record]]]
]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _chunk_by_size(
    items: Iterable, size_fn: Callable[[object], int], limit: int
) -> Iterator[Iterator]:
    """Split a stream into chunks that end on reaching ``limit`` bytes. Exhaust each before requesting the next."""

    def iter_chunk(first: object) -> Iterator:
        chunk_bytes = 0
        for item in itertools.chain([first], items):
            yield item
            if (chunk_bytes := chunk_bytes + size_fn(item) + _FIELD_BYTES) >= limit:
                return

    items = iter(items)
    return map(iter_chunk, items)


def _build_response_record(page: dict, place: tuple) -> Record:
    payload = page["payload"]
    digest = sha1_of(page["payload"])
    url = re.sub(
        r"[\x00-\x20\x7f]+", lambda match: quote(match[0]), page["url"] or NO_URL
    )
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": record_id(*place, page["page_id"], url, page["date"], digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return Record([], http_head + payload).changed(fields)


def _record_to_row(record: Record) -> tuple:
    """Return the record's values for the ``HEADER_SCHEMA`` columns after ``place``, followed by its payload."""
    headers = record.values()
    payload = None
    payload_stats = (None, None)
    record_type = headers.get("warc-type")
    digest = normalize_digest(headers.get("warc-payload-digest", ""))
    if record_type == RESPONSE:
        payload = record.block[len(record.http_head()) :]
        # SHA-1 collisions can be crafted, so a second hash must also match before a payload is dropped.
        fingerprint = int.from_bytes(hashlib.sha256(payload).digest()[:8], signed=True)
        digest = sha1_of(payload)
        payload_stats = (len(payload), fingerprint)
    page_id = headers.get("page-id", "")
    capture_key = None
    is_int64 = (
        len(page_id) <= 20
        and page_id.removeprefix("-").isdecimal()
        and -(2**63) <= int(page_id) < 2**63
    )
    if "warc-refers-to-date" in headers and "warc-refers-to" not in headers:
        url = headers.get(
            "warc-refers-to-target-uri", headers.get("warc-target-uri", "")
        )
        capture_key = f"{headers['warc-refers-to-date']} {url}"
    return (
        headers.get("warc-record-id"),
        record_type,
        int(page_id) if is_int64 else None,
        *(
            headers.get(name)
            for name in ("warc-target-uri", "warc-date", "warc-refers-to")
        ),
        capture_key,
        digest or None,
        *payload_stats,
        payload,
    )


def _rewrite_record(record: Record, decision: dict | None) -> Record:
    """Regenerate a record's IDs and, given a ``decision``, convert it to a revisit of that decision's original."""
    is_unresolved = not decision and record.values().get("warc-type") == REVISIT
    id_fields = [
        name for name in _ID_FIELDS if not (is_unresolved and name == "warc-refers-to")
    ]
    fields = [
        (name, record_id(value) if name.lower() in id_fields else value)
        for name, value in record.fields
    ]
    if not decision:
        return Record(fields, record.block)
    original = decision["original"]
    updates = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id(original["record_id"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{decision['payload_digest']}",
        "WARC-Truncated": "length",
    }
    if decision["record_id"] == original["record_id"]:
        updates["WARC-Record-ID"] = record_id(
            decision["record_id"], decision["archive"], decision["place"]
        )
    return Record(fields, record.http_head()).changed(updates)


def _resolve_revisit_digests(headers: DataFrame) -> DataFrame:
    """Fill in the digest of revisits without a SHA-1 from the referenced response, by ID or else by date and URL.

    Crawlers write such revisits when they use another hash algorithm or the server responds "not modified".
    A reference that matches responses with different payloads is left unresolved.
    """
    join_key = coalesce("refers_to_id", "refers_to_capture")
    has_sha1 = col("payload_digest").rlike("^[A-Z2-7]{32}$")
    needs_digest = (
        col("record_type").eqNullSafe(REVISIT)
        & join_key.isNotNull()
        & ~has_sha1.eqNullSafe(True)
    )
    revisits = headers.filter(needs_digest).withColumn("name", join_key)
    if revisits.isEmpty():
        return headers
    response_keys = explode(array("record_id", concat("date", lit(" "), "url"))).alias(
        "name"
    )
    responses = headers.filter(col("record_type") == RESPONSE).select(
        response_keys, "payload_digest"
    )
    matches_by_key = broadcast_or_salted_join(
        responses,
        materialize(revisits.select("name").distinct(), "names"),
        "name",
        "inner",
    ).groupBy("name")
    digests = matches_by_key.agg(
        F.min("payload_digest").alias("found"), F.max("payload_digest").alias("rival")
    )
    revisits = broadcast_or_salted_join(
        revisits,
        materialize(digests.filter("found = rival").drop("rival"), "digests"),
        "name",
    )
    revisits = revisits.withColumn(
        "payload_digest", coalesce("found", "payload_digest")
    )
    return headers.filter(~needs_digest).union(revisits.select(*headers.columns))


def _with_originals(headers: DataFrame) -> DataFrame:
    """Add the ``original`` response to materialized headers for each digest shared by multiple records.

    The minimum is partially aggregated in each task and the join back is broadcast or salted, so a
    heavily duplicated payload doesn't cause skew.
    """
    headers = _resolve_revisit_digests(headers)
    is_response = col("record_type") == RESPONSE
    first_response = F.min(
        when(
            is_response,
            struct(col("page_id").isNull().alias("unnamed"), *_ORIGINAL_RECORD_COLUMNS),
        )
    )
    by_digest = headers.filter(col("record_type").isin(RESPONSE, REVISIT)).groupBy(
        "payload_digest"
    )
    originals = by_digest.agg(
        first_response.dropFields("unnamed").alias("original"),
        count("*").alias("records"),
    )
    return broadcast_or_salted_join(
        headers,
        materialize(originals.filter("records > 1").drop("records"), "originals"),
        "payload_digest",
    )


def _output_archive_name(archive_index: int) -> str:
    return f"part-{archive_index:07d}.warc.gz"


def _write_file(
    file: pa.NativeFile, name: str, records: Iterable[Record], level: int
) -> None:
    """Write a warcinfo record followed by ``records``, each as a separate gzip member so tools can seek to it."""
    first = list(itertools.islice(records := iter(records), 1))
    first_headers = first[0].values() if first else {}
    info_id = record_id(name, first_headers.get("warc-record-id"))
    info_fields = {
        "WARC-Type": INFO,
        "WARC-Record-ID": info_id,
        "WARC-Date": first_headers.get("warc-date", NO_DATE),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    info_record = Record(
        list(info_fields.items()),
        b"software: topicmill\r\nformat: WARC File Format 1.1\r\n",
    )
    data_records = (
        record.changed({"WARC-Warcinfo-ID": info_id})
        for record in itertools.chain(first, records)
    )
    for record in itertools.chain([info_record], data_records):
        file.write(gzip.compress(record.to_bytes(), level, mtime=0))


def _write_and_commit(
    rows: DataFrame, generate_archives: _ArchiveGenerator, folder: str, level: int
) -> "Archives":
    """Write archives to a staging folder, then commit only the files from task attempts that Spark accepted."""
    spark = rows.sparkSession
    fs = FileSystem(rows.sparkSession)
    target = TaskFolder.of(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} already holds files")
    with own_steps(spark), draft_folder(spark, folder) as staging:

        def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for name, records in generate_archives(batches):
                with staging.new_file(temp_name := uuid.uuid4().hex) as file:
                    _write_file(file, name, records, level)
                yield [temp_name], [name]

        def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for row in _rows(batches):
                staging.move(row["draft"], target, row["name"])
                yield ([row["name"]],)

        staged_files = materialize(
            map_batches(rows, stage_files, "draft string, name string"), "drafts"
        )
        fs.write_text(f"{folder}/{STARTED}", "")
        map_batches(staged_files, commit_files, "name string").count()
    fs.write_text(f"{folder}/{FINISHED}", "")
    return Archives.open(spark, folder)


def _read_archive(folder: TaskFolder, name: str) -> Iterator[tuple[int, Record]]:
    """Yield ``(position, record)`` pairs from an archive, skipping warcinfo records."""
    with folder.open(name) as file:
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if name.endswith(".gz") else file,
            1 << 16,
        )
        try:
            for position, record in enumerate(parse_records(stream)):
                if record.values().get("warc-type") != INFO:
                    yield position, record
        except (CorruptArchiveError, OSError, zlib.error) as exc:
            raise CorruptArchiveError(f"{name} can't be read: {exc}") from exc


def _rewrite_archive_records(
    folder: TaskFolder, name: str, decisions: Iterator[dict]
) -> Iterator[Record]:
    """Yield an archive's rewritten records. ``decisions`` must be in file order."""
    next_decision = next(decisions, None)
    for position, record in _read_archive(folder, name):
        has_decision = next_decision and next_decision["place"] == position
        yield _rewrite_record(record, next_decision if has_decision else None)
        next_decision = next(decisions, None) if has_decision else next_decision


def write_archives(
    pages: DataFrame,
    folder: str,
    date: Column | None = None,
    archive_bytes: int = 1 << 30,
    level: int = 6,
) -> "Archives":
    """Write a response record for each row of ``page_id``, ``url`` and ``html`` to a new folder, without a shuffle.

    The payload is the full HTML in UTF-8, or empty if null. ``date`` is the capture timestamp. Null or empty
    URLs become ``NO_URL`` and null timestamps become ``NO_DATE``; spaces and control characters in URLs are
    percent-encoded. Duplicate rows each get a record, other columns are ignored, and empty input produces no
    archives. Archives roll over at ``archive_bytes`` uncompressed bytes. ``level`` is the gzip compression level.
    """
    epoch_seconds = (
        lit(0)
        if date is None
        else coalesce(unix_seconds(date.cast("timestamp")), lit(0))
    )
    utc_timestamp = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(
        secs=epoch_seconds
    )
    rows = pages.select(
        col("page_id").cast("bigint").cast("string"),
        col("url").cast("string"),
        date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )

    def generate_archives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Iterable[Record]]]:
        for index, chunk in enumerate(
            _chunk_by_size(
                _rows(batches), lambda page: len(page["payload"]), archive_bytes
            )
        ):
            name = f"part-{TaskContext.get().partitionId():07d}-{index:04d}.warc.gz"
            yield name, (
                _build_response_record(page, (name, position))
                for position, page in enumerate(chunk)
            )

    return _write_and_commit(rows, generate_archives, folder, level)


@dataclass(frozen=True)
class Archives:
    """A folder's ``.warc`` and ``.warc.gz`` files, from this library or a crawler. Each is read by a single task."""

    spark: SparkSession
    folder: TaskFolder
    names: list[str]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Archives":
        """Open a folder of archives. Raise if it is missing or contains an incomplete write from this library."""
        task_folder = TaskFolder.of(spark, folder)
        fs = FileSystem(spark)
        names = fs.names(folder)
        if not fs.exists(folder) or (STARTED in names and FINISHED not in names):
            raise FileNotFoundError(f"{folder} holds no finished archives")
        return cls(
            spark,
            task_folder,
            sorted(name for name in names if name.endswith((".warc", ".warc.gz"))),
        )

    def records(self, payloads: bool = False) -> DataFrame:
        """Return the ``HEADER_SCHEMA`` columns of all non-warcinfo records, optionally with their ``payload``.

        ``archive`` is an index into ``names``, and ``place`` is the record's position in that file. Only
        responses have a payload, whose size and digest are computed; other records report their declared digest.
        For a revisit that doesn't reference its original by ID, ``refers_to_capture`` holds the original's date
        and URL. Page IDs that aren't 64-bit integers become null. Each record is loaded fully into memory,
        regardless of size. A corrupt file fails the job with an error that names the file.
        """
        folder = self.folder

        def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for file in _rows(batches):
                records = _read_archive(folder, file["name"])
                rows = (
                    (file["archive"], position, *_record_to_row(record))
                    for position, record in records
                )
                for chunk in _chunk_by_size(
                    rows, lambda row: len(row[-1] or b""), SLICE_BYTES
                ):
                    yield list(zip(*chunk))[: None if payloads else -1]

        return map_batches(
            self._by_archive(self._files()),
            read_archives,
            HEADER_SCHEMA + ", payload binary" * payloads,
        )

    def resolved(self) -> DataFrame:
        """Return the headers, adding to each revisit its digest's ``original`` response and payload size.

        A revisit without a SHA-1 takes the digest of the response it references. The original and size are
        null if the payload isn't in any of these archives.
        """
        headers = _with_originals(materialize(self.records(), "headers"))
        headers = headers.withColumn(
            "original", when(col("record_type") == REVISIT, col("original"))
        )
        return headers.withColumn(
            "payload_bytes", coalesce("payload_bytes", "original.payload_bytes")
        )

    def pages(self) -> DataFrame:
        """Return the ``page_id``, ``url``, ``date`` and ``payload`` of every response and revisit.

        Unresolved revisits have a null payload. Only payloads referenced by a revisit are shuffled or
        broadcast, once each.
        """
        columns = ("page_id", "url", "date")
        location = struct("archive", "place").alias("location")
        revisits = self.resolved().filter(col("record_type") == REVISIT)
        revisits = materialize(
            revisits.select(*columns, "original.archive", "original.place"), "revisits"
        )
        responses = self.records(payloads=True).filter(col("record_type") == RESPONSE)
        original_locations = materialize(revisits.select(location).distinct(), "wanted")
        payloads = materialize(
            broadcast_or_salted_join(
                responses.select(location, "payload"),
                original_locations,
                "location",
                "inner",
            ),
            "payloads",
        )
        restored = broadcast_or_salted_join(
            revisits.select(*columns, location), payloads, "location"
        )
        return responses.select(*columns, "payload").union(
            restored.select(*columns, "payload")
        )

    def deduplicate(
        self, folder: str, min_bytes: int = 0, level: int = 6
    ) -> "Archives":
        """Copy the archives to a new folder, deduplicating response payloads of at least ``min_bytes``.

        The response with the smallest page ID (nulls last) is kept, with ties broken by earliest date and then
        archive order. Duplicates become revisits of it, and existing revisits are updated to reference it.
        Revisits without an original and other record types are passed through. Every record gets a new ID,
        and references between records are updated to match.

        Repeating an interrupted call rereads the headers and copies only the missing archives. Resuming with
        different records or settings raises an error, and the folder can't be opened until the job completes.
        """
        fs = FileSystem(self.spark)
        target = TaskFolder.of(self.spark, folder)
        existing_files = set(fs.names(folder))
        if existing_files and (
            STARTED not in existing_files or FINISHED in existing_files
        ):
            raise FileExistsError(f"{folder} already holds files")
        is_not_original = (col("archive") != col("original.archive")) | (
            col("place") != col("original.place")
        )
        is_duplicate = (col("fingerprint") == col("original.fingerprint")) & (
            col("payload_bytes") >= min_bytes
        )

        with own_steps(self.spark):
            headers = materialize(self.records(), "headers")
            checksum = headers.agg(
                F.sum(xxhash64(*headers.columns).cast("decimal(38)"))
            ).first()[0]
            job_signature = json.dumps(
                [len(self.names), str(checksum), min_bytes, level]
            )
            if not existing_files:
                fs.publish_text(f"{folder}/{STARTED}", job_signature)
            elif fs.read_text(f"{folder}/{STARTED}") != job_signature:
                raise ValueError(
                    f"{folder} holds unfinished archives of other records or settings"
                )
            revisits = _with_originals(headers).filter(
                is_not_original & (is_duplicate | (col("record_type") == REVISIT))
            )
            with draft_folder(self.spark, folder) as staging:
                self._copy_missing(revisits, existing_files, target, staging, level)
        fs.write_text(f"{folder}/{FINISHED}", "")
        return Archives.open(self.spark, folder)

    def _copy_missing(
        self,
        revisits: DataFrame,
        existing_files: Collection[str],
        target: TaskFolder,
        staging: TaskFolder,
        level: int,
    ) -> None:
        """Copy archives not in ``existing_files``, committing each as it completes. Task retries are idempotent."""
        source = self.folder

        def copy_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for archive_index, rows in itertools.groupby(
                _rows(batches), key=lambda row: row["archive"]
            ):
                if name := next(rows)["name"]:
                    with target.publishing(
                        _output_archive_name(archive_index), staging
                    ) as file:
                        _write_file(
                            file,
                            _output_archive_name(archive_index),
                            _rewrite_archive_records(source, name, rows),
                            level,
                        )
                    yield ([name],)

        decisions = revisits.select(
            "archive", "place", "record_id", "payload_digest", "original"
        )
        # Only archives still to be copied have a file row. Its null ``place`` sorts it ahead of the decisions.
        rows = self._by_archive(
            self._files(existing_files).unionByName(decisions, allowMissingColumns=True)
        )
        map_batches(
            rows.sortWithinPartitions("archive", "place"), copy_archives, "name string"
        ).count()

    def _files(self, copies: Collection[str] = ()) -> DataFrame:
        """Return the index and name of each archive whose output file is not in ``copies``."""
        files = (
            (index, name)
            for index, name in enumerate(self.names)
            if _output_archive_name(index) not in copies
        )
        return create_local_df(self.spark, files, "archive int, name string")

    def _by_archive(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(max(len(self.names), 1), "archive")
