"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The two gzip ID bytes, followed by the compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 31
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
# Maximum number of payload bytes that deflate can store uncompressed before it must insert a block header.
_STORED_BLOCK_BYTES = 65_535


class CorruptArchive(ValueError):
    """Raised when the bytes at an offset are not a single, complete gzipped WARC record."""


class Record(NamedTuple):
    """A WARC record stored in the byte range `[offset, end)`. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC record or an HTTP message (they share a layout), omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into headers and body. Folded lines are unfolded and repeated headers are comma-joined."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    headers = {}
    for line in (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers, body


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    record = format_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records_in_range(
    archive: BinaryIO, size: int, start: int, stop: int
) -> Iterator[Record]:
    """Yield the records that start in `[start, stop)`. The last record may extend past `stop`.

    Corrupt data is never silently skipped: each reader also checks that its last record is followed by a valid
    boundary for the next reader to start from.
    """
    boundaries = (
        offset
        for offset in _find_magic_offsets(archive, start, stop)
        if _is_record_boundary(archive, size, offset)
    )
    offset = 0 if start == 0 else next(boundaries, size)
    while offset < min(stop, size):
        record = _read_record(archive, offset)
        yield record
        offset = record.end
    if not _is_record_boundary(archive, size, offset):
        raise CorruptArchive(f"The records from offset {offset} on are damaged.")


def _find_magic_offsets(archive: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, stop, _READ_BYTES):
        archive.seek(chunk_start)
        chunk = archive.read(min(_READ_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1)
        match_index = -1
        while (match_index := chunk.find(GZIP_MAGIC, match_index + 1)) >= 0:
            yield chunk_start + match_index


def _is_record_boundary(archive: BinaryIO, size: int, candidate: int) -> bool:
    """Return whether consecutive valid records run from `candidate` to EOF or span more than one stored block.

    One valid record is not enough, because a payload may itself be an archive that deflate stored uncompressed.
    """
    offset = candidate
    try:
        while offset < size and offset - candidate <= _STORED_BLOCK_BYTES:
            offset = _read_record(archive, offset).end
    except CorruptArchive:
        return False
    return True


def _read_record(archive: BinaryIO, offset: int) -> Record:
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    end = offset
    while not decompressor.eof:
        chunk = archive.read(_READ_BYTES)
        end += len(chunk)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptArchive(
                f"There is no intact gzip member at offset {offset}."
            ) from error
        if not chunk or not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
            raise CorruptArchive(
                f"The gzip member at offset {offset} is cut off or holds no record."
            )
    headers, body = parse_message(bytes(content))
    block = body.removesuffix(_BLANK_LINE)
    length = headers.get("content-length", "")
    if not length.isdecimal() or int(length) != len(block):
        raise CorruptArchive(
            f"The gzip member at offset {offset} does not hold exactly one record."
        )
    return Record(offset, end - len(decompressor.unused_data), headers, block)
