"""Serialization and parsing of individual WARC 1.1 records, and formatting of their CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Mapping
from urllib.parse import quote

from staycast.llm.zip_directory import ArchiveError

GZIP = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base32(hashlib.sha1(payload).digest())


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def escape_header_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters for use in a header. Null or empty gives ``about:blank``."""
    return (
        re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one optionally gzipped record into its headers (with lowercase names) and payload."""
    try:
        head, _, rest = (
            zlib.decompress(data, GZIP) if data.startswith(GZIP_MAGIC) else data
        ).partition(BLANK_LINE)
    except zlib.error as error:
        raise ArchiveError(f"the record is damaged: {error}") from error
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise ArchiveError("the range holds no whole record")
    block = rest[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(BLANK_LINE)[2] if is_http else block


def format_index_line(url: str, date: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ line that sorts by host (labels reversed, as in SURT), then by path and timestamp."""
    host, path = re.match(
        r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    key = ",".join(reversed(host.split("."))) + ")" + (path or "/")
    return " ".join([key, re.sub(r"\D", "", date), json.dumps({"url": url, **fields})])
