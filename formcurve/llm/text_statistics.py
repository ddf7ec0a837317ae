"""Batch computation of the text statistics used by the base quality rules."""

import numpy as np
import pyarrow as pa

from formcurve.llm import arrays

SYMBOL_BYTES = arrays.byte_lookup_table(b"#*$%&|<>")
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTIC_COLUMNS`` for each text in a binary array."""
    data, offsets = arrays.flatten_binary(texts)
    words, word_offsets = arrays.split_words(data, offsets)
    is_char_start = (data & 0xC0) != 0x80
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": arrays.segment_sums(
            is_char_start & ~arrays.is_whitespace(data), offsets
        ),
        "n_symbols": arrays.segment_sums(SYMBOL_BYTES[data], offsets),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts.to_pylist()]
        ),
        "n_repeat_words": _count_repeated_words(words, word_offsets),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    word_ids = words.indices.to_numpy().astype(np.int64)
    vocab_size = len(words.dictionary)
    text_ids = arrays.segment_ids(offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_keys = text_ids[starts]
    for step in range(3):
        if int(trigram_keys.max(initial=0) + 1) * vocab_size >= 2**63:
            trigram_keys = np.unique(trigram_keys, return_inverse=True)[1]
        trigram_keys = trigram_keys * vocab_size + word_ids[starts + step]
    _, trigram_ids, counts = np.unique(
        trigram_keys, return_inverse=True, return_counts=True
    )
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[starts[counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return arrays.segment_sums(in_repeated_trigram, offsets)
