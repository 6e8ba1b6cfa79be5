"""Serialize and parse WARC 1.1 records, each as a separate gzip member to allow random access."""

from __future__ import annotations

import gzip
from base64 import b32encode
from dataclasses import dataclass
from hashlib import sha1
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE = "response"
REVISIT = "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_LEVEL = 3


class CorruptRecordError(ValueError):
    """Raised when a record's payload does not match the digest in its header."""


@dataclass(frozen=True)
class Record:
    """An archived page. The size and digest describe the full payload, even when it is omitted."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None

    @classmethod
    def of(
        cls, page_id: int | None, url: str | None, body: bytes, refers_to: int | None
    ) -> Record:
        record_type, payload = (
            (RESPONSE, body) if refers_to is None else (REVISIT, None)
        )
        return cls(
            page_id,
            url,
            record_type,
            refers_to,
            len(body),
            _compute_digest(body),
            payload,
        )

    def serialize(self, archive: str, date: str) -> bytes:
        """Serialize the record as a gzip member.

        Record ids are derived from ``archive``, the page id and the payload digest, so a revisit
        can compute the id of its response.
        """
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": self.payload_bytes,
        }
        block = _format_header("HTTP/1.1 200 OK", http_headers) + (self.payload or b"")
        fields = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": self._record_id(archive, self.page_id),
            "WARC-Date": date,
            "WARC-Target-URI": quote(
                self.url or _PLACEHOLDER_URL, safe=_URL_SAFE_CHARS
            ),
            "WARC-Payload-Digest": f"sha1:{self.payload_digest}",
            "Page-ID": self.page_id,
        }
        if self.record_type == REVISIT:
            fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = self._record_id(archive, self.refers_to)
            fields["Refers-To-Page-ID"] = self.refers_to
        fields["Content-Type"] = "application/http; msgtype=response"
        fields["Content-Length"] = len(block)
        return gzip.compress(
            _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR,
            _GZIP_LEVEL,
            mtime=0,
        )

    @classmethod
    def parse(cls, gzip_member: bytes | memoryview) -> Record:
        """Parse a record, validating a response's payload against its declared digest."""
        fields, rest = _parse_header(gzip.decompress(gzip_member))
        http_headers, body = _parse_header(rest[: int(fields["Content-Length"])])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        is_response = fields["WARC-Type"] == RESPONSE
        if is_response and _compute_digest(body) != digest:
            raise CorruptRecordError(fields["WARC-Record-ID"])
        url = fields["WARC-Target-URI"]
        page_id, refers_to = (
            int(fields[name]) if name in fields else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        return cls(
            page_id=page_id,
            url=None if url == _PLACEHOLDER_URL else url,
            record_type=fields["WARC-Type"],
            refers_to=refers_to,
            payload_bytes=(
                len(body) if is_response else int(http_headers["Content-Length"])
            ),
            payload_digest=digest,
            payload=body if is_response else None,
        )

    def _record_id(self, archive: str, page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{archive}#{page_id}/{self.payload_digest}').urn}>"


def _compute_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), rest
