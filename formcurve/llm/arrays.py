"""Ragged array helpers (flat values plus offsets) for handling text and token ids on executors."""

import numpy as np
import pyarrow as pa

# Prime multipliers used by the XXH64 hash.
XXH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table indicating which byte values are in ``members``."""
    return np.isin(np.arange(256), list(members))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and its n + 1 value offsets."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def id_type(packed: bool) -> str:
    """Return the Spark type of an :func:`id_column`."""
    return "binary" if packed else "array<int>"


def id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a token id column of lists, or of binary-packed little-endian 32-bit integers."""
    ids = ids.astype("<i4", copy=False)
    return (
        binary_array(ids.view(np.uint8), 4 * offsets)
        if packed
        else list_array(ids, offsets)
    )


def flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an :func:`id_column` to ids and offsets. Null rows are empty; null ids become -1."""
    if pa.types.is_list(column.type):
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return column.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
    data, offsets = flatten_binary(column)
    if (offsets % 4).any():
        raise ValueError("Packed token ids take four bytes each")
    return data.view("<i4"), offsets // 4


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode a binary array as UTF-8. Invalid bytes become replacement characters."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to 0."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace, returning dictionary-encoded words and per-text word offsets."""
    in_word = ~is_whitespace(data)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
    lengths = segment_sums(in_word, np.append(starts, len(data)))
    words = binary_array(data[in_word], lengths_to_offsets(lengths)).dictionary_encode()
    return words, np.searchsorted(starts, offsets)


def hash_longs(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with XXH64. Seed ``xxhash64(a)`` gives Spark's ``xxhash64(a, v)``."""
    p1, p2, p3, p4, p5 = XXH_PRIMES
    state = (seeds.view(np.uint64) + p5 + 8) ^ (
        _rotate_left(values.view(np.uint64) * p2, 31) * p1
    )
    state = _rotate_left(state, 27) * p1 + p4
    state = (state ^ (state >> 33)) * p2
    state = (state ^ (state >> 29)) * p3
    return (state ^ (state >> 32)).view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
