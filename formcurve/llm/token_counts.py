"""Exact token counts, with large documents distributed across tasks as overlapping chunks.

A large text is split into overlapping chunks at arbitrary positions, and each chunk is encoded with
offsets. Tokens near a chunk's edges may be wrong, so adjacent chunks are merged at a stable
boundary: a position in their overlap, away from both edges, where both start a pre-token with the
same token ID.

The result is exact. A pre-tokenizer scans left to right and keeps no state between pre-tokens, so
two scans that start a pre-token at the same position agree from there on, and no token spans two
pre-tokens. The first chunk starts in alignment with the full text, and each merge preserves that
alignment. If an overlap has no stable boundary, the text is split again with larger overlaps.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding

from formcurve.functions.expressions import aliased_columns
from formcurve.llm import arrays
from formcurve.llm.tasks import (
    TEXT_BYTES,
    ColumnBatch,
    checkpoint_rows,
    map_batches,
    scratch,
    slice_batches,
    repartition_for_parallelism,
)
from formcurve.llm.vocabulary import encoder_for, read_vocabulary
from formcurve.operators.skew import salted_join

OVERLAP_GROWTH_FACTOR = 8

# Chunk edge margin, on top of the longest special token, for characters normalization may change.
EDGE_CHARS = 4

BOUNDARIES_TYPE = "array<struct<place: long, token_id: int, tokens_before: long>>"


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching unchunked tokenization.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. No special tokens are added, and there
    is no truncation or padding. Special tokens within a text follow the library's default handling.

    Null and empty texts have 0 bytes and tokens. Duplicate rows and rows with null IDs are
    preserved, and other columns are ignored. A tokenizer holds at most one chunk at a time, which
    grows beyond ``chunk_chars`` only when a pre-token is longer than the overlap.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and at most chunk_chars")
    definition = read_vocabulary(tokenizer_path)
    with scratch() as stage:
        first_pass_df = map_batches(
            docs_df.selectExpr("doc_id", TEXT_BYTES),
            partial(
                _count_single_chunks, definition=definition, most_bytes=chunk_chars
            ),
            "doc_id long, n_bytes long, n_tokens long, text binary",
        )
        staged_df = stage(first_pass_df.selectExpr("*", "sha2(text, 256) AS digest"))
        pending_df = staged_df.filter("digest IS NOT NULL").select("digest", "text")
        aligned_dfs = [pending_df.limit(0).selectExpr("digest", "0L AS spliced_tokens")]
        while not pending_df.isEmpty():
            deduplicated_df = pending_df.dropDuplicates(["digest"])
            chunks_df = _encode_chunks(
                deduplicated_df, definition, chunk_chars, overlap_chars
            )
            merged_df = stage(_merge_chunk_counts(chunks_df))
            aligned_dfs.append(merged_df.filter("aligned").drop("aligned"))
            unaligned_df = merged_df.filter("NOT aligned")
            if unaligned_df.isEmpty():
                break
            pending_df = stage(pending_df.join(unaligned_df, "digest", "left_semi"))
            overlap_chars *= OVERLAP_GROWTH_FACTOR
            chunk_chars = max(chunk_chars, 2 * overlap_chars)
        large_counts_df = reduce(DataFrame.unionByName, aligned_dfs)
        large_docs_df = staged_df.filter("digest IS NOT NULL").select(
            "doc_id", "n_bytes", "digest"
        )
        return checkpoint_rows(
            salted_join(large_docs_df, large_counts_df, ["digest"], "doc_id")
            .selectExpr("doc_id", "n_bytes", "spliced_tokens AS n_tokens")
            .unionByName(
                staged_df.filter("digest IS NULL").select(
                    "doc_id", "n_bytes", "n_tokens"
                )
            )
        )


def _count_single_chunks(
    batches: Iterator[pa.RecordBatch], definition: str, most_bytes: int
) -> Iterator[ColumnBatch]:
    """Count tokens for texts that fit in one chunk, and pass larger texts through for chunking."""
    for batch in slice_batches(batches, size=4 << 20):
        n_bytes = pc.binary_length(batch["text"])
        is_large = pc.greater(n_bytes, most_bytes)
        # Copy first, because Arrow's if_else returns incorrect offsets for a sliced binary array.
        texts = pa.concat_arrays([batch["text"]])
        _, offsets = encoder_for(definition).encode(pc.if_else(is_large, b"", texts))
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": n_bytes,
            "n_tokens": offsets[1:] - offsets[:-1],
            "text": pc.if_else(is_large, texts, None),
        }


def _encode_chunks(
    texts_df: DataFrame, definition: str, stride: int, overlap: int
) -> DataFrame:
    """Chunk the texts and return each chunk's token count and head and tail overlap boundaries."""

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in slice_batches(batches, size=1):
            (text,) = arrays.decode_strings(batch["text"])
            starts = range(0, max(len(text) - overlap, 1), stride)
            yield {
                "digest": batch["digest"].to_pylist() * len(starts),
                "chunk": range(len(starts)),
                "is_last": [start == starts[-1] for start in starts],
                "text": [text[start : start + stride + overlap] for start in starts],
            }

    def tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in slice_batches(batches):
            encoder = encoder_for(definition)
            margin = encoder.longest_special + EDGE_CHARS
            counts, heads, tails = [], [], []
            for row in batch.to_pylist():
                tokens = encoder.tokenizer.encode(row["text"], add_special_tokens=False)
                find_boundaries = partial(
                    _pre_token_boundaries, tokens, row["chunk"] * stride
                )
                counts.append(len(tokens))
                heads.append(
                    find_boundaries(margin, overlap - margin) if row["chunk"] else None
                )
                tails.append(
                    None
                    if row["is_last"]
                    else find_boundaries(stride + margin, stride + overlap - margin)
                )
            keys = {"digest": batch["digest"], "chunk": batch["chunk"]}
            yield keys | {"n_tokens": counts, "head": heads, "tail": tails}

    chunks_df = map_batches(
        texts_df,
        split_into_chunks,
        "digest string, chunk long, is_last boolean, text string",
    )
    schema = f"digest string, chunk long, n_tokens long, head {BOUNDARIES_TYPE}, tail {BOUNDARIES_TYPE}"
    return map_batches(
        repartition_for_parallelism(chunks_df, "digest", "chunk"),
        tokenize_chunks,
        schema,
    )


def _pre_token_boundaries(
    tokens: Encoding, origin: int, low: int, high: int
) -> list[tuple[int, int, int]]:
    """Return the starts of pre-tokens entirely within chunk characters ``low`` to ``high``."""
    first_index = bisect_left(
        range(len(tokens)), low, key=lambda index: tokens.token_to_chars(index)[0]
    )
    token_ids, boundaries = tokens.ids, []
    for index in range(max(first_index, 1), len(tokens)):
        start = tokens.token_to_chars(index)[0]
        if start > high:
            break
        is_word_start = tokens.token_to_word(index) != tokens.token_to_word(index - 1)
        if is_word_start and tokens.token_to_chars(index - 1)[1] <= start:
            boundaries.append((origin + start, token_ids[index], index))
    return boundaries[:-1]


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum each text's tokens without double-counting overlaps, and flag if all overlaps aligned.

    For each overlap (``seam``), add the left chunk's tokens before the shared boundary and
    subtract the right chunk's tokens before it.
    """
    overlap_sides_df = chunks_df.selectExpr(
        "digest",
        """stack(2,
            chunk - 1, NULL, head, 0L,
            chunk, tail, NULL, if(tail IS NULL, n_tokens, 0L)
        ) AS (seam, tail, head, final_tokens)""",
    ).filter("seam >= 0")
    boundary_keys = (
        "transform({}, boundary -> struct(boundary.place, boundary.token_id))".format
    )
    tokens_before = "try_element_at(filter({}, b -> b.place = common.place), 1).tokens_before".format
    overlaps_df = (
        overlap_sides_df.groupBy("digest", "seam")
        .agg(
            *aliased_columns(
                tail="max(tail)", head="max(head)", final_tokens="sum(final_tokens)"
            )
        )
        .selectExpr(
            "*",
            f"array_min(array_intersect({boundary_keys('tail')}, {boundary_keys('head')})) AS common",
        )
    )
    return overlaps_df.groupBy("digest").agg(
        *aliased_columns(
            spliced_tokens=f"sum(coalesce({tokens_before('tail')} - {tokens_before('head')}, final_tokens))",
            aligned="bool_and(tail IS NULL OR common IS NOT NULL)",
        )
    )
