"""Locate and decompress the gzip members (RFC 1952) that start in a byte range of a file."""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

# The two gzip magic bytes, followed by the compression method code for deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"

# Compressed bytes per decompression call. Deflate expands them by at most about 1000x.
CHUNK_BYTES = 1 << 14


def is_compressed(file: pa.NativeFile) -> bool:
    """Return True if the file starts with the gzip magic bytes, regardless of its extension."""
    return file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC


class GzipRange:
    """A byte range of a file, buffered once. Only members extending past it cause more reads."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self._file, self._start = file, start
        self._data = file.read_at(
            min(stop + len(GZIP_MAGIC) - 1, file.size()) - start, start
        )

    def members(self) -> Iterator[tuple[int, int]]:
        """Yield start and end offsets of members with a valid checksum, including nested ones."""
        for match in re.finditer(GZIP_MAGIC, self._data):
            offset = self._start + match.start()
            if end := self.inflate(offset):
                yield offset, end

    def inflate(self, offset: int, output: bytearray | None = None) -> int | None:
        """Decompress the member at ``offset`` and return its end offset, or None if it is invalid.

        Decompressed bytes are appended to ``output`` if it is given.
        """
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            if not (chunk := self._piece(offset)):
                return None
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if output is not None:
                output += decompressed
            offset += len(chunk)
        return offset - len(decompressor.unused_data)

    def _piece(self, offset: int) -> bytes:
        buffer_offset = offset - self._start
        if buffer_offset < len(self._data):
            return self._data[buffer_offset : buffer_offset + CHUNK_BYTES]
        return self._file.read_at(min(CHUNK_BYTES, self._file.size() - offset), offset)
