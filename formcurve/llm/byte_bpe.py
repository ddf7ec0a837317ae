"""Byte-level BPE encoding and decoding with ``tiktoken`` and a local rank file."""

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from formcurve.llm import arrays
from formcurve.llm.tasks import TEXT_BYTES, ColumnBatch, map_batches, slice_batches
from formcurve.llm.vocabulary import read_vocabulary

# Standard pre-tokenization pattern for byte-level BPE. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends, regardless of surrounding context: at the start
# of whitespace, and where punctuation follows a letter or digit.
SAFE_BOUNDARY = regex.compile(
    r"(?r)(?<=\S)(?=[ \t\n\r])|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])(?=[!-/:-@\[-`{-~、。，])"
)

WHOLE_TEXT_PATTERN = r"[\s\S]+"


def bpe_encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    piece_chars: int = 16_384,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids``, without special tokens.

    The ids are an array, or a binary value of little-endian unsigned 32-bit integers if ``packed``
    is set. Text longer than ``piece_chars`` is encoded in chunks split at safe boundaries, which
    does not change the ids. ``round_trip`` adds ``decoded`` as :func:`bpe_decode` does, but in the
    same Python worker, avoiding the extra worker per task that a second operator would need.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null ``doc_id`` are
    preserved, and other columns are ignored.
    """
    ranks = read_vocabulary(ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        codec = _get_codec(ranks, pattern)
        for batch in slice_batches(batches):
            ids_per_doc = [
                codec.encode(text, piece_chars)
                for text in arrays.decode_strings(batch["text"])
            ]
            ids = np.concatenate(ids_per_doc)
            offsets = arrays.lengths_to_offsets(list(map(len, ids_per_doc)))
            token_ids = arrays.id_column(ids, offsets, packed)
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "token_ids": token_ids,
                **(
                    {"decoded": _decode_token_ids(token_ids, ranks)}
                    if round_trip
                    else {}
                ),
            }

    schema = f"doc_id long, n_tokens long, token_ids {arrays.id_type(packed)}"
    schema += ", decoded binary" if round_trip else ""
    return map_batches(docs.selectExpr("doc_id", TEXT_BYTES), encode_batches, schema)


def bpe_decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode packed or array ``token_ids`` to raw bytes, adding or replacing ``decoded``.

    The bytes may be invalid UTF-8, since ids can end mid-character. Empty input gives empty bytes.
    The result is null if ``token_ids`` is null, or contains a null or out-of-vocabulary id.
    """
    ranks = read_vocabulary(ranks_path)
    encoded_df = encoded_df.drop("decoded")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in slice_batches(batches, "token_ids"):
            decoded = _decode_token_ids(batch["token_ids"], ranks)
            yield dict(zip(batch.column_names, batch.columns)) | {"decoded": decoded}

    return map_batches(
        encoded_df,
        decode_batches,
        f"{encoded_df.schema.toNullable().toDDL()}, decoded binary",
    )


def split_at_safe_boundaries(text: str, max_chars: int) -> Iterator[str]:
    """Split text at safe boundaries. Chunks exceed ``max_chars`` only if no boundary is in range."""
    start = search_pos = 0
    while len(text) - search_pos > max_chars:
        boundary = SAFE_BOUNDARY.search(text[search_pos : search_pos + max_chars + 1])
        search_pos += boundary.start() if boundary else max_chars
        if boundary:
            yield text[start:search_pos]
            start = search_pos
    yield text[start:]


def _decode_token_ids(token_ids: pa.Array, ranks: str) -> pa.Array:
    vocab, (ids, offsets) = _tokens_by_id(ranks), arrays.flatten_ids(token_ids)
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    data, byte_offsets = arrays.flatten_binary(tokens)
    unknown_counts = arrays.segment_sums(
        tokens.is_null().to_numpy(zero_copy_only=False), offsets
    )
    is_valid = pc.and_(token_ids.is_valid(), pa.array(unknown_counts == 0))
    return pc.if_else(is_valid, arrays.binary_array(data, byte_offsets[offsets]), None)


class _Codec:
    def __init__(self, ranks: str, pattern: str) -> None:
        self._ranks = _parse_ranks(ranks)
        self._pattern = pattern
        self._splitting = self._encoding(pattern)

    def encode(self, text: str, piece_chars: int) -> np.ndarray:
        pieces = (
            split_at_safe_boundaries(text, piece_chars)
            if self._pattern == SPLIT_PATTERN
            else [text]
        )
        return np.concatenate(
            [self._encode_piece(piece, piece_chars) for piece in pieces]
        )

    def _encode_piece(self, piece: str, piece_chars: int) -> np.ndarray:
        if len(piece) <= piece_chars:
            return np.array(self._splitting.encode_ordinary(piece), np.int32)
        # tiktoken's regex engine overflows its stack on very long runs of whitespace.
        matches = regex.finditer(self._pattern, piece)
        ids = (
            id_ for match in matches for id_ in self._merging.encode_ordinary(match[0])
        )
        return np.fromiter(ids, np.int32)

    @functools.cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding(WHOLE_TEXT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@functools.lru_cache(maxsize=1)
def _get_codec(ranks: str, pattern: str) -> _Codec:
    return _Codec(ranks, pattern)


@functools.lru_cache(maxsize=1)
def _tokens_by_id(ranks: str) -> pa.Array:
    tokens = {rank: token for token, rank in _parse_ranks(ranks).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def _parse_ranks(ranks: str) -> dict[bytes, int]:
    lines = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}
