"""Serialize and parse WARC 1.1 records (ISO 28500). Headers are derived from the page, so output is deterministic."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
# Profile URI defined by the standard for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The target URI is mandatory, so pages without a URL use this placeholder.
FALLBACK_TARGET_URI = "about:invalid"


class Capture(NamedTuple):
    """Identifies a page. `tag` disambiguates rows that share a page id."""

    page_id: int | None
    tag: int
    url: str | None

    def record_id(self, payload_digest: str, date: str) -> str:
        return _make_record_id(
            f"{self.page_id} {self.tag} {self.target()} {payload_digest} {date}"
        )

    def target(self) -> str:
        """Return the URL with whitespace, control characters and non-ASCII characters percent-encoded."""
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else FALLBACK_TARGET_URI
        )


def build_info_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers,
        _serialize_fields(
            {"software": "funnelworks", "format": "WARC File Format 1.1"}
        ),
    )


def build_page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Build a response record, or a revisit record without the payload if an `original` that has it is given."""
    digest = _compute_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _serialize_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    return _serialize_record(
        headers,
        b"HTTP/1.1 200 OK"
        + LINE_END
        + http_headers
        + LINE_END
        + (b"" if original else payload),
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records in a stream. Raises ValueError on a length or digest mismatch."""
    while version := stream.readline():
        if version != VERSION + LINE_END:
            raise ValueError(f"expected the start of a record, found {version[:40]!r}")
        headers = _parse_fields(
            iter(lambda: stream.readline().removesuffix(LINE_END), b"")
        )
        block = stream.read(int(headers["content-length"]))
        record_id = headers["warc-record-id"]
        if (
            stream.read(4) != 2 * LINE_END
            or _compute_digest(block) != headers["warc-block-digest"]
        ):
            raise ValueError(f"record {record_id} is damaged")
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(2 * LINE_END)
        is_response = headers["warc-type"] == "response"
        target_uri = headers["warc-target-uri"]
        if is_response and _compute_digest(payload) != headers["warc-payload-digest"]:
            raise ValueError(
                f"the payload of record {record_id} does not match its digest"
            )
        yield {
            "page_id": _parse_optional_int(headers.get("page-id")),
            "url": None if target_uri == FALLBACK_TARGET_URI else target_uri,
            "record_id": record_id,
            "record_type": headers["warc-type"],
            "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
            "refers_to_record": headers.get("warc-refers-to"),
            "payload_bytes": int(
                _parse_fields(iter(http_headers.split(LINE_END)[1:]))["content-length"]
            ),
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:"),
            "payload": payload if is_response else None,
        }


def _serialize_record(headers: dict, block: bytes) -> bytes:
    header_bytes = _serialize_fields(
        headers
        | {"WARC-Block-Digest": _compute_digest(block), "Content-Length": len(block)}
    )
    return b"".join(
        [VERSION, LINE_END, header_bytes, LINE_END, block, LINE_END, LINE_END]
    )


def _serialize_fields(fields: dict) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def _parse_fields(lines: Iterator[bytes]) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _compute_digest(content: bytes) -> str:
    return "sha256:" + hashlib.sha256(content).hexdigest()


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
