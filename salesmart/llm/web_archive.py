"""Derive metadata and plain-text records from the responses of a web archive.

Each WARC response yields two records that refer to it: a ``metadata`` record
with its headers, HTTP status, title and links as JSON, and a ``conversion``
record with the page's plain text.  Both keep the source's identifier, date,
address and payload digest.  Their own identifiers follow from the source's,
so a rerun gives the same records.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.html_parts import BLOCKS, PART, joined_blocks

_LINK = re.compile(r"(?:^|\s)(?:href|src)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
FIELDS = ("source_id", "record_type", "record_id", "refers_to", "target_uri", "date", "source_digest", "block_digest",
          "content_type", "block")


def digest(data: bytes) -> str:
    """SHA-1 digest as archives write it."""
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _headers(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name; a folded line belongs to the one before."""
    found, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            found[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def joined_chunks(body: bytes) -> bytes:
    """Data of a chunked body; a body without chunk sizes is returned as it is, as some archives join the chunks."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := re.fullmatch(rb"\s*([0-9A-Fa-f]{1,8})\s*(?:;.*)?", body[at:end])):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + length])
        at = end + 4 + length
    return b"".join(parts) if parts else body


def unpacked(body: bytes, encoding: str) -> bytes:
    """A body without its content encoding: gzip or deflate, also with the end missing.

    A body that doesn't begin as its encoding does was stored plain and stays.
    Of other encodings only a plain body is kept.
    """
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return body if body.lstrip()[:1] == b"<" else b""
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS) if encoding == "deflate" else (zlib.MAX_WBITS | 32,):
        parts, rest = [], body
        try:
            while rest:  # gzip data may have several members
                member = zlib.decompressobj(form)
                parts.append(member.decompress(rest))
                rest = member.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def read_response(record: bytes | None) -> tuple[dict[str, str], str, dict[str, str], bytes] | None:
    """WARC headers, HTTP status line, HTTP headers and payload; None unless it is a whole response record.

    The payload is the body without chunks, still in its content encoding.
    """
    head, _, content = (record or b"").partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    warc = _headers(lines)
    if not version.startswith("WARC/") or warc.get("warc-type") != "response" or "warc-record-id" not in warc:
        return None
    length = warc.get("content-length", "")
    content = content[:int(length)] if length.isdigit() else content.removesuffix(b"\r\n\r\n")
    http, _, payload = content.partition(b"\r\n\r\n")
    status, *lines = http.decode("latin-1").split("\r\n")
    fields = _headers(lines)
    return warc, status, fields, joined_chunks(payload) if "chunked" in fields.get("transfer-encoding", "").lower() else payload


def page_summary(html: str) -> tuple[str, list[str], str]:
    """Title, links and visible text of a page."""
    title, links, pieces, in_title = [], [], [], False
    for part in PART.finditer(html):
        if text := part["text"]:
            (title if in_title else pieces).append(text)
        elif tag := (part["tag"] or "").lower():
            if tag == "title":
                in_title = not part["end"]
            elif part["more"] and (link := _LINK.search(part["more"])):
                links.append(unescape(link[1] or link[2] or link[3] or ""))
            if tag in BLOCKS or tag == "br":
                pieces.append(None)
    return joined_blocks(title), links, joined_blocks(pieces)


def derived_records(record: bytes | None) -> list[tuple[str | None, ...]]:
    """The two records of one response as rows of ``FIELDS``; none for other or broken records."""
    found = read_response(record)
    if found is None:
        return []
    warc, status, http, payload = found
    body = payload
    for encoding in reversed(http.get("content-encoding", "").lower().split(",")):
        body = unpacked(body, encoding.strip())
    charset = _CHARSET.search(http.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        html = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        html = body.decode("utf-8", "replace")
    title, links, text = page_summary(html)
    source, source_digest = warc["warc-record-id"], warc.get("warc-payload-digest") or digest(payload)
    metadata = json.dumps({"warc": warc, "status": status, "http": http, "title": title, "links": links},
                          ensure_ascii=False, sort_keys=True)
    rows = []
    for kind, content_type, block in (("metadata", "application/json", metadata), ("conversion", "text/plain", text)):
        rows.append((source, kind, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>", source,
                     warc.get("warc-target-uri"), warc.get("warc-date"), source_digest, digest(block.encode()),
                     content_type, block))
    return rows


def warc_bytes(row: dict[str, str | None]) -> bytes:
    """A derived record as it stands in a WARC file."""
    block = row["block"].encode()
    fields = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", row["record_id"]), ("WARC-Refers-To", row["refers_to"]),
              ("WARC-Target-URI", row["target_uri"]), ("WARC-Date", row["date"]),
              ("WARC-Payload-Digest", row["source_digest"]), ("WARC-Block-Digest", row["block_digest"]),
              ("Content-Type", row["content_type"]), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derive_archive(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records of every response in ``records``, one row each with ``FIELDS``.

    ``record_col`` holds whole WARC records as bytes.  Records of other
    types, null ones and ones without an identifier yield nothing; a
    response without a payload yields empty text.  Chunked, gzip and deflate
    bodies are decoded first.  Repeated records yield
    equal rows.  Other columns are not read.
    """
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for record in batch.column(0) for row in derived_records(record.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in range(len(FIELDS))],
                                             list(FIELDS))

    return records.select(F.col(record_col).cast("binary")).mapInArrow(derive, ", ".join(f"{name} string" for name in FIELDS))
