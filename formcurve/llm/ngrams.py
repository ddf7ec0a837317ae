"""Pack byte n-grams into integers and count them per language across a corpus.

Each byte of a text ends one n-gram and occupies its lowest eight bits. Masking therefore gives the
lower-order n-gram ending at the same position, and a right shift gives the context.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.llm import arrays
from formcurve.llm.tasks import (
    SLICE_BYTES,
    TEXT_BYTES,
    ColumnBatch,
    map_batches,
    slice_batches,
)

MAX_ORDER = 7

# Padding for positions before the start of a text. This byte never occurs in UTF-8.
START_BYTE = 0xFF

# A task flushes its partial counts once it has buffered this many entries.
MAX_BUFFERED_COUNTS = 1 << 21


def ngram_mask(order: int) -> int:
    """Return the bit mask for an n-gram of the given order."""
    return (1 << 8 * order) - 1


def iter_ngram_windows(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the n-gram ending at each byte, in windows of bounded size regardless of text length."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    int64_view = np.ndarray(len(data), ">i8", padded, strides=(1,))
    for start in range(0, len(data), SLICE_BYTES):
        window = slice(start, min(start + SLICE_BYTES, len(data)))
        ngrams = int64_view[window] & ngram_mask(order)
        for prefix_length in range(1, order):
            positions = offsets[:-1] + prefix_length - 1
            positions = positions[
                (positions < offsets[1:])
                & (positions >= window.start)
                & (positions < window.stop)
            ]
            ngrams[positions - start] |= ngram_mask(order) ^ ngram_mask(prefix_length)
        yield window, ngrams


def clip_offsets(offsets: np.ndarray, window: slice) -> np.ndarray:
    """Clip offsets to a window, relative to its start. Segments outside it become empty."""
    return offsets.clip(window.start, window.stop) - window.start


def split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield each language in the batch with its rows. ``lang`` must not be null."""
    languages = batch["lang"].dictionary_encode()
    for index, language in enumerate(languages.dictionary.to_pylist()):
        yield language, batch.filter(languages.indices.to_numpy() == index)


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, returning ``lang``, ``gram`` and ``seen`` (the count).

    ``lang`` must not be null. Counts are pre-aggregated within each task, so frequent n-grams or
    languages do not skew the reducers.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffer: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slice_batches(batches):
            for language, rows in split_by_language(batch):
                for _, ngrams in iter_ngram_windows(
                    *arrays.flatten_binary(rows["text"]), order
                ):
                    new_counts = np.unique(ngrams, return_counts=True)
                    buffer[language] = (
                        _merge_counts(buffer[language], new_counts)
                        if language in buffer
                        else new_counts
                    )
                    if (
                        sum(len(counts) for _, counts in buffer.values())
                        >= MAX_BUFFERED_COUNTS
                    ):
                        yield from _flush_counts(buffer)
        yield from _flush_counts(buffer)

    texts = docs.selectExpr("lang", TEXT_BYTES)
    partial_counts = map_batches(
        texts, count_partition, "lang string, gram long, seen long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))


def _merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(ngrams, kind="stable")
    group_starts = np.flatnonzero(np.diff(ngrams[sort_indices], prepend=-1))
    return ngrams[sort_indices[group_starts]], np.add.reduceat(
        counts[sort_indices], group_starts
    )


def _flush_counts(
    buffer: dict[str, tuple[np.ndarray, np.ndarray]],
) -> Iterator[ColumnBatch]:
    while buffer:
        language, (ngrams, counts) = buffer.popitem()
        yield {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "seen": counts}
