"""Parse and serialize WARC records (ISO 28500), which consist of header fields followed by a content block."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RESPONSE = "response"
REVISIT = "revisit"
INFO = "warcinfo"
# The standard profile URI for revisits whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_HEX_SHA1 = re.compile("[0-9A-F]{40}")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def sha1_of(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def normalize_digest(raw_digest: str) -> str:
    """Convert a Base32 or hex SHA-1 to the ``sha1_of`` format. Other digests keep their algorithm prefix."""
    digest = raw_digest.upper().removeprefix("SHA1:").removeprefix("SHA-1:")
    return (
        base64.b32encode(bytes.fromhex(digest)).decode()
        if _HEX_SHA1.fullmatch(digest)
        else digest
    )


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record ID from ``key_parts``, so that task retries write the same ID."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


class Record(NamedTuple):
    """A WARC record. ``fields`` are in file order and may repeat; their names are case-insensitive."""

    fields: list[tuple[str, str]]
    block: bytes

    def values(self) -> dict[str, str]:
        """Return the first value of each field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def changed(self, updates: dict[str, str | None]) -> "Record":
        """Return a copy with the given fields added or replaced. A value of None removes the field."""
        updated_names = {name.lower() for name in updates}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in updated_names
        ]
        return Record(
            [field for field in updates.items() if field[1] is not None]
            + unchanged_fields,
            self.block,
        )

    def http_head(self) -> bytes:
        """Return the HTTP status line, headers and trailing blank line. The rest of the block is the payload."""
        if not self.block.startswith(b"HTTP/"):
            return b""
        head = b"".join(self.block.partition(_BLANK_LINE)[:2])
        return b"".join(head.partition(b"\n\n")[:2])

    def to_bytes(self) -> bytes:
        """Serialize the record, recomputing its content length and block digest."""
        fields = self.changed(
            {"WARC-Block-Digest": None, "Content-Length": None}
        ).fields
        fields += [
            ("WARC-Block-Digest", f"sha1:{sha1_of(self.block)}"),
            ("Content-Length", str(len(self.block))),
        ]
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields)]
        )
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Blocks are read by length, so they may contain arbitrary bytes."""
    while version := stream.readline(64):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version!r}")
        fields = []
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                line = "{}:{} {}".format(*fields.pop(), line.lstrip(" \t"))
            name, _, value = line.partition(":")
            fields.append((name, value.strip(" \t")))
        length = next(
            (
                value
                for name, value in reversed(fields)
                if name.lower() == "content-length"
            ),
            "",
        )
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError("a record has no length or is cut off")
        yield Record(fields, block)
