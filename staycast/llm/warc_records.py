"""Build and parse individual WARC 1.1 records: page responses, revisits and the warcinfo record that starts a file."""

import string
from collections.abc import Iterator, Mapping
from urllib.parse import quote

RECORD_SCHEMA = "record_id string, record_type string, page_id long, url string, refers_to_id string, payload binary"

_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

# Placeholder for pages without a URL, since WARC requires a target URI.
_NO_URL = "urn:staycast:no-url"


def build_info_record(record_id: str, file_name: str, date: str) -> bytes:
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_record(
        "warcinfo",
        record_id,
        date,
        fields,
        b"software: staycast\r\nformat: WARC File Format 1.1\r\n",
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's payload, or a revisit without it if the page has an ``original``."""
    fields = {
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["size"]
    )
    if page["original"] is None:
        return _build_record(
            "response", page["record_id"], date, fields, headers + page["payload"]
        )
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{page['original']['record_id']}>",
        "WARC-Refers-To-Target-URI": _encode_target_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_record("revisit", page["record_id"], date, fields, headers)


def parse_pages(data: bytes) -> Iterator[dict]:
    """Parse concatenated WARC records, yielding responses and revisits as dictionaries matching ``RECORD_SCHEMA``."""
    start = 0
    while start < len(data):
        block_start = data.index(_BLANK_LINE, start) + len(_BLANK_LINE)
        version, *lines = (
            data[start : block_start - len(_BLANK_LINE)].decode().split("\r\n")
        )
        fields = dict(line.split(": ", 1) for line in lines)
        block_end = block_start + int(fields["Content-Length"])
        if version != _VERSION or not data.startswith(_BLANK_LINE, block_end):
            raise ValueError(f"no whole WARC record at offset {start}")
        start = block_end + len(_BLANK_LINE)
        if (record_type := fields["WARC-Type"]) in ("response", "revisit"):
            yield {
                "record_id": fields["WARC-Record-ID"][1:-1],
                "record_type": record_type,
                "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                "url": (
                    None
                    if fields["WARC-Target-URI"] == _NO_URL
                    else fields["WARC-Target-URI"]
                ),
                "refers_to_id": (
                    fields["WARC-Refers-To"][1:-1] if record_type == "revisit" else None
                ),
                "payload": (
                    data[block_start:block_end].partition(_BLANK_LINE)[2]
                    if record_type == "response"
                    else None
                ),
            }


def _build_record(
    record_type: str, record_id: str, date: str, extra_fields: Mapping, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
    }
    fields |= {**extra_fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ["\r\n".join([_VERSION, *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode everything in the URL except visible ASCII to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else _NO_URL
