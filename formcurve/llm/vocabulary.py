"""Tokenizer vocabulary loading and batch text encoding with the ``tokenizers`` library."""

import functools
import json
import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from formcurve.llm import arrays

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Per-worker cache limits: number of words, and total bytes of words and token ids.
MEMO_WORDS = 750_000
CACHE_BYTES = 48 << 20

# Characters per tokenizer call. Limits memory, as the library uses a few hundred bytes per token.
CHARS_PER_CALL = 1 << 16

# Pre-tokenizer regex used by tokenizers that drop whitespace and add end-of-word markers.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

LETTER_BYTES = arrays.byte_lookup_table(string.ascii_letters.encode())
WORD_END_BYTES = arrays.byte_lookup_table(string.punctuation.replace("|", "").encode())

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_WHITESPACE_BYTES = arrays.byte_lookup_table(b"\x80\x81\x9a\xa0\xc2")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file. Its content is serialized with tasks, so executors need no copy."""
    return Path(path).read_text(encoding="utf-8")


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes whole texts without added special tokens, truncation or padding.

    Most words in a corpus repeat. If the tokenizer is guaranteed to encode words independently,
    each word is tokenized once and its token ids are cached. Caching does not change the output.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self.longest_special = max(
            (len(t["content"]) for t in config["added_tokens"]), default=0
        )
        self._folds_case = _drops_whitespace_and_case(config)
        self._by_word = _has_split_safe_special_tokens(config) and (
            self._folds_case or _splits_before_whitespace(config)
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary array of texts into flattened token ids and per-text offsets."""
        if not self._by_word:
            encoded = self._by_library(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        data, offsets = arrays.flatten_binary(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = arrays.binary_array(data, boundaries).dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return encoded.values.to_numpy(), token_offsets.astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._folds_case:
            trimmed = pc.ascii_ltrim_whitespace(words.view(pa.large_string()))
            lowercased = pc.ascii_lower(trimmed).view(pa.large_binary())
            words = pc.if_else(pc.ascii_is_alpha(trimmed), lowercased, words)
        requested = words.dictionary_encode()
        hits = pc.index_in(self._words, requested.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = requested.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._by_library(misses)])
        token_ids = self._ids.take(cache_indices[requested.indices.to_numpy()])
        while (
            len(self._words) > MEMO_WORDS
            or self._words.nbytes + self._ids.nbytes > CACHE_BYTES
        ):
            keep_count = (
                len(self._words) * 3 // 4
            )  # Evict the newest; frequent words are cached early.
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        return token_ids

    def _by_library(self, texts: pa.Array) -> pa.Array:
        decoded = arrays.decode_strings(texts)
        batch_indices = arrays.flatten_binary(texts)[1][:-1] // CHARS_PER_CALL
        bounds = [*np.flatnonzero(np.diff(batch_indices, prepend=-1)), len(decoded)]
        ids, lengths = [np.empty(0, np.int32)], []
        for start, stop in zip(bounds, bounds[1:]):
            encodings = self.tokenizer.encode_batch_fast(
                decoded[start:stop], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        return arrays.list_array(
            np.concatenate(ids), arrays.lengths_to_offsets(lengths)
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets no pre-token spans: the start of whitespace, or punctuation after a letter."""
    is_space = arrays.is_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    multibyte_indices = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80))
    is_boundary[
        multibyte_indices[UNICODE_WHITESPACE_BYTES[data[multibyte_indices]]] + 2
    ] = False
    before_punctuation = np.flatnonzero(WORD_END_BYTES.take(data[1:]))
    is_boundary[before_punctuation[LETTER_BYTES[data[before_punctuation]]] + 1] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _has_split_safe_special_tokens(config: dict) -> bool:
    """Check that no special token can contain a word boundary or match across one."""
    return all(
        re.fullmatch(r"<\|[a-z]+\|>", token["content"])
        and not any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in config["added_tokens"]
    )


def _splits_before_whitespace(config: dict) -> bool:
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    pre_tokenizer = config["pre_tokenizer"] or {}
    return config["normalizer"] is None and expected.items() <= pre_tokenizer.items()


def _drops_whitespace_and_case(config: dict) -> bool:
    expected_normalizers = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ]
    expected_splitter = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    first_step, *other_steps = (config["pre_tokenizer"] or {}).get("pretokenizers") or [
        None
    ]
    return (
        (config["normalizer"] or {}).get("normalizers") == expected_normalizers
        and first_step == expected_splitter
        and all(step["type"] == "ByteLevel" for step in other_steps)
    )
