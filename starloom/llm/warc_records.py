"""Read and write individual records in the WARC 1.1 format (ISO 28500)."""

import io
import re
from collections.abc import Mapping
from typing import BinaryIO

# Named fields defined by the WARC standard.
STANDARD_HEADERS = (
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-IP-Address",
    "WARC-Concurrent-To",
    "WARC-Warcinfo-ID",
    "WARC-Block-Digest",
    "WARC-Payload-Digest",
    "WARC-Identified-Payload-Type",
    "WARC-Refers-To",
    "WARC-Refers-To-Target-URI",
    "WARC-Refers-To-Date",
    "WARC-Profile",
    "WARC-Truncated",
    "WARC-Filename",
    "Content-Type",
    "Content-Length",
)
_MAX_LINE_BYTES = 1024 * 1024
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")


def header_to_column(header: str) -> str:
    """Map a header to its column: ``WARC-Target-URI`` to target_uri, ``WARC-Type`` to record_type."""
    name = header.strip().lower().removeprefix("warc-").replace("-", "_")
    return "record_type" if name == "type" else name


_COLUMN_TO_HEADER = {header_to_column(header): header for header in STANDARD_HEADERS}


def read_headers(stream: BinaryIO) -> dict[str, str | int] | None:
    """Return the next record's headers keyed by column name, or None at end of file.

    Leaves the stream positioned at the start of the record's content block.
    """
    while (version := stream.readline(_MAX_LINE_BYTES)) and not version.strip():
        continue
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
    headers, column = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and column:
            headers[column] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            column = header_to_column(name)
            headers[column] = value.strip(" \t")
    if not headers.get("content_length", "").isdecimal():
        raise ValueError("a WARC record has no Content-Length")
    return headers | {"content_length": int(headers["content_length"])}


def read_block(stream: BinaryIO, headers: Mapping) -> dict[str, str | bytes]:
    """Read the record's raw ``payload``, plus its ``http_head`` if it holds an HTTP message."""
    block = stream.read(headers["content_length"])
    _expect_end_of_record(stream)
    if not headers.get("content_type", "").lower().startswith("application/http"):
        return {"payload": block}
    head, *payload = _END_OF_HTTP_HEAD.split(block, maxsplit=1)
    return {"http_head": head.decode("latin-1"), "payload": b"".join(payload)}


def skip_block(stream: BinaryIO, headers: Mapping) -> None:
    stream.seek(headers["content_length"], io.SEEK_CUR)
    _expect_end_of_record(stream)


def serialize(record: Mapping) -> bytes:
    """Serialize a row as a WARC record, omitting null columns and computing Content-Length."""
    headers = {column: value for column, value in record.items() if value is not None}
    block = headers.pop("payload", b"")
    if "http_head" in headers:
        block = headers.pop("http_head").encode("latin-1") + b"\r\n\r\n" + block
    headers["content_length"] = len(block)
    lines = [
        f"{_COLUMN_TO_HEADER.get(column) or column.replace('_', '-').title()}: {value}"
        for column, value in headers.items()
    ]
    escaped = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *escaped, "", ""]).encode(), block, b"\r\n\r\n"]
    )


def _expect_end_of_record(stream: BinaryIO) -> None:
    if stream.read(1) not in (b"\r", b"\n"):
        raise ValueError("a WARC record is cut off or has a wrong Content-Length")
