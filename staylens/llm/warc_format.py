"""WARC record framing (ISO 28500): header fields, a blank line, a content block and two CRLFs."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_COPY_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when the next record in a stream is malformed or truncated."""


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields set to None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + RECORD_END


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name, skipping the first line."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's header, including the trailing blank line. Return None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with a WARC version")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header does not end")
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in bounded chunks, delimited only by ``Content-Length``."""
    content_length = fields.get("content-length", "")
    if not (
        content_length.isascii()
        and content_length.isdigit()
        and len(content_length) < 20
    ):
        raise CorruptArchiveError("a record has no valid Content-Length")
    remaining = int(content_length)
    while remaining:
        chunk = stream.read(min(remaining, _COPY_BYTES))
        if not chunk:
            raise CorruptArchiveError("a block is cut short")
        remaining -= len(chunk)
        yield chunk
