"""Convert documents to sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from formcurve.llm import arrays
from formcurve.llm.tasks import TEXT_BYTES, ColumnBatch, map_batches, slice_batches

LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def shingle_sets(
    docs_df: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each row's ``doc_id``, set ``size``, 128-bit set ``fingerprint`` and ``shingles``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is the 64-bit hash of
    ``width`` consecutive words, or of all words if the text has fewer. ``shingles`` contains only
    hashes in the lowest ``sample_fraction`` of the hash range, so sampling is consistent across
    documents.
    """
    max_hash = int(min(sample_fraction, 1) * 2**64) - 2**63 - 1

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in slice_batches(batches):
            hash_sets = _build_shingle_sets(batch["text"], width)
            samples = [
                hashes[: np.searchsorted(hashes, max_hash, "right")]
                for hashes in hash_sets
            ]
            offsets = arrays.lengths_to_offsets(list(map(len, samples)))
            yield {
                "doc_id": batch["doc_id"],
                "size": list(map(len, hash_sets)),
                "fingerprint": list(map(xxhash.xxh3_128_digest, hash_sets)),
                "shingles": arrays.list_array(np.concatenate(samples), offsets),
            }

    schema = "doc_id long, size long, fingerprint binary, shingles array<long>"
    return map_batches(
        docs_df.selectExpr("doc_id", TEXT_BYTES), compute_shingles, schema
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    data, offsets = arrays.flatten_binary(texts)
    words, offsets = arrays.split_words(LOWERCASE_TABLE[data], offsets)
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = arrays.expand_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    shingles = np.zeros(len(starts), np.int64)
    for step in range(width):
        combined_hashes = arrays.hash_longs(
            word_hashes.take(starts + step, mode="clip"), shingles
        )
        shingles = np.where(starts + step < ends, combined_hashes, shingles)
    return [
        _unique_hashes(hashes) for hashes in np.split(shingles, np.cumsum(counts)[:-1])
    ]


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first_occurrence]
