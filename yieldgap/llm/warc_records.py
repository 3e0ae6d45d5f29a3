"""Serialize and parse WARC 1.1 records. Each record is a separate gzip member, so it can be read by byte range."""

import base64
import hashlib
import uuid
import zlib
from urllib.parse import quote

GZIP_WBITS = 31
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"


def compress(content: bytes) -> bytes:
    return zlib.compress(content, level=3, wbits=GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    return zlib.decompress(member, wbits=GZIP_WBITS)


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: yieldgap\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record, or a headers-only revisit record if ``original`` (``page_id`` and ``url``) is given."""
    payload_digest = digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], payload_digest, date
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _serialize_record(
        headers, http_header + BLANK_LINE + (b"" if original else payload)
    )


def parse_page(member: bytes) -> tuple:
    """Parse a record into (page id, URI, record type, referenced page id, full payload size, digest, stored payload).

    Raises ``ValueError`` if a response's payload does not match its declared size and digest.
    """
    warc_header, _, body = decompress(member).partition(BLANK_LINE)
    headers = _fields(warc_header)
    http_header, _, payload = body[: int(headers["Content-Length"])].partition(
        BLANK_LINE
    )
    declared = int(_fields(http_header)["Content-Length"]), headers[
        "WARC-Payload-Digest"
    ].removeprefix("sha1:")
    if headers["WARC-Type"] == "revisit":
        payload = None
    elif declared != (len(payload), digest(payload)):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        refers_to,
        *declared,
        payload,
    )


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    warc_header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return compress(warc_header.encode() + BLANK_LINE + block + BLANK_LINE)


def _fields(raw_header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_header.decode().split("\r\n")[1:])


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode a URL so it cannot inject a line break into the header."""
    return quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=")
