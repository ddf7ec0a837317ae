"""Token id file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

An id is split into chunks, least significant bits first. Level 0 holds the first chunk of every id,
level 1 the second chunk of ids that have one, and so on. Each level has a bitmap of continuation
bits, and an entry's rank (the number of set bits before it) is its index in the next level. A rank
directory samples every 512th entry, so random access takes three small reads per level.

The layout is little-endian: the magic bytes, the number of levels, five 64-bit integers per level
(the fields of :class:`Level`), then each level's chunks, bitmap and directory. Chunks are packed in
groups of eight: first the whole bytes of each, then one byte per remaining bit plane.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"TOKDAC01"
RANK_SAMPLE_INTERVAL = 512
UINT64_DTYPE = np.dtype("<u8")


class Level(NamedTuple):
    """A level's chunk width in bits, entry count, and the byte offsets of its three sections."""

    width: int
    entries: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize file size, by dynamic programming over bit positions."""
    n_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    entry_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bit) for bit in range(1, n_bits)),
    ]
    overhead_bits = 1 + 8 * UINT64_DTYPE.itemsize / RANK_SAMPLE_INTERVAL
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        best[low] = min(
            (
                entry_counts[low] * (high - low + overhead_bits * (high < n_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def encode_codes(ids: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Serialize non-negative ids, using the optimal chunk widths by default."""
    if ids.min(initial=0) < 0:
        raise ValueError("Token ids must be neither null nor negative")
    remaining = ids.astype("<u4")
    widths = widths or optimal_chunk_widths(ids)
    if int(remaining.max(initial=0)) >> sum(widths):
        raise ValueError(
            f"Chunks of {widths} bits cannot hold the id {remaining.max()}"
        )
    levels, sections = [], []
    offset = len(MAGIC) + UINT64_DTYPE.itemsize * (1 + len(Level._fields) * len(widths))
    for depth, width in enumerate(widths, 1):
        chunks = _pack_bits(remaining, width)
        high_bits = remaining >> width
        has_next_chunk = high_bits != 0 if depth < len(widths) else np.zeros(0, bool)
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        ranks = np.append(0, np.cumsum(np.bitwise_count(bitmap), dtype=np.int64))
        directory = ranks[:: RANK_SAMPLE_INTERVAL // 8].astype(UINT64_DTYPE)
        bitmap_offset = offset + chunks.nbytes
        levels.append(
            Level(
                width,
                len(remaining),
                offset,
                bitmap_offset,
                bitmap_offset + bitmap.nbytes,
            )
        )
        sections += [chunks, bitmap, directory]
        offset = levels[-1].directory_at + directory.nbytes
        remaining = high_bits.compress(has_next_chunk)
    header = np.array(
        [len(levels), *(field for level in levels for field in level)], UINT64_DTYPE
    )
    return b"".join([MAGIC, *(section.tobytes() for section in (header, *sections))])


class CodeReader:
    """Random-access reader that fetches only the bytes needed for an id or range of ids."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("Not a file of directly addressable codes")
        (n_levels,) = self._numbers(len(MAGIC), 1).tolist()
        header = self._numbers(
            len(MAGIC) + UINT64_DTYPE.itemsize, n_levels * len(Level._fields)
        )
        self.levels = [
            Level(*fields) for fields in header.reshape(n_levels, -1).tolist()
        ]

    def read(self, start: int, count: int = 1, depth: int = 0) -> np.ndarray:
        """Read ``count`` ids from index ``start``, or their remaining bits if ``depth`` > 0."""
        level = self.levels[depth]
        if not 0 <= start <= start + count <= level.entries:
            raise IndexError(f"The file has {level.entries} ids")
        group, group_offset = divmod(start, 8)
        n_groups = -(-(group_offset + count) // 8)
        packed = self._bytes(
            level.chunks_at + group * level.width, n_groups * level.width
        )
        ids = _unpack_bits(packed, level.width)[group_offset : group_offset + count]
        if depth + 1 < len(self.levels):
            block, block_offset = divmod(start, RANK_SAMPLE_INTERVAL)
            bitmap = self._bytes(
                level.bitmap_at + block * RANK_SAMPLE_INTERVAL // 8,
                -(-(block_offset + count) // 8),
            )
            has_next_chunk = np.unpackbits(
                bitmap, count=block_offset + count, bitorder="little"
            ).view(bool)
            continued_indices = np.flatnonzero(has_next_chunk[block_offset:])
            if len(continued_indices):
                (rank,) = self._numbers(
                    level.directory_at + block * UINT64_DTYPE.itemsize, 1
                ).tolist()
                rank += int(np.count_nonzero(has_next_chunk[:block_offset]))
                ids[continued_indices] |= (
                    self.read(rank, len(continued_indices), depth + 1) << level.width
                )
        return ids

    def _bytes(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count, offset), np.uint8, count)

    def _numbers(self, offset: int, count: int) -> np.ndarray:
        return self._bytes(offset, count * UINT64_DTYPE.itemsize).view(UINT64_DTYPE)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the lowest ``width`` bits of each value into ``width`` bytes per eight values."""
    values = np.pad(values, (0, -len(values) % 8))
    groups = np.empty((len(values) // 8, width), np.uint8)
    for low in range(0, width - 7, 8):
        groups[:, low : low + 8] = (values >> low).astype(np.uint8).reshape(-1, 8)
    high_bits = (values >> (width - width % 8)).astype(np.uint8)
    for bit in range(width - width % 8, width):
        groups[:, bit] = np.packbits(high_bits & (1 << bit % 8), bitorder="little")
    return groups


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    groups = packed.reshape(-1, width)
    high_bits = np.zeros(8 * len(groups), np.uint8)
    for bit in range(width - width % 8, width):
        high_bits |= np.unpackbits(groups[:, bit], bitorder="little") * (1 << bit % 8)
    values = high_bits.astype(np.uint32)
    for low in reversed(range(0, width - 7, 8)):
        values = (values << 8) | groups[:, low : low + 8].ravel()
    return values
