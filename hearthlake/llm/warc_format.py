"""Read and write WARC 1.1 records in Zstandard frames, following the IIPC proposal for `.warc.zst` files.

Each file starts with a skippable frame containing the compression dictionary. Each record is a separate frame,
which allows random access by offset, while the dictionary captures the content shared across records.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic number and header layout of the skippable dictionary frame.
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")
# Zstandard dictionary training fails with fewer samples than this.
_MIN_SAMPLES = 8


def message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message: start line, headers, blank line and body. Headers set to None are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + body


def record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record."""
    return (
        message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + b"\r\n\r\n"
    )


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line."""
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip(" \t")
    return headers


def train_dictionary(
    records: Sequence[bytes], size: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary of at most `size` bytes, with a lower cap for small samples that can't offset the overhead."""
    size = min(size, max(sum(map(len, records)) // 20, 1024))
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    # Use fixed segment sizes to skip the trainer's parameter search.
    cover_params = {"k": min(size, 1024), "d": 8, "f": 18, "steps": 1}
    return zstandard.train_dictionary(
        size, samples, split_point=1.0, level=level, **cover_params
    )


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the file's leading dictionary frame. The dictionary itself is compressed without a dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return _SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed


def read_records(
    source: BinaryIO, offset: int | None = None
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, content block) for each record in an archive, starting from the record at `offset` if given."""
    magic, size = _SKIPPABLE_HEADER.unpack(source.read(_SKIPPABLE_HEADER.size))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("The archive doesn't begin with a dictionary")
    frame_data = source.read(size)
    dictionary = (
        zstandard.decompress(frame_data)
        if frame_data.startswith(zstandard.FRAME_HEADER)
        else frame_data
    )
    if offset is not None:
        source.seek(offset)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    stream = io.BufferedReader(
        decompressor.stream_reader(source, read_across_frames=True, closefd=False)
    )
    while start_line := stream.readline():
        headers = read_fields(stream)
        block = stream.read(int(headers.get("Content-Length", 0)))
        if not start_line.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError("The archive holds a broken record")
        yield headers, block
