"""Test token counts, BPE and the token store against library tokenization of unchunked texts."""

import base64
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formcurve.llm import queries, vocabulary
from formcurve.llm.addressable_codes import (
    CodeReader,
    optimal_chunk_widths,
    encode_codes,
)
from formcurve.llm.byte_bpe import (
    SPLIT_PATTERN,
    bpe_decode,
    bpe_encode,
    split_at_safe_boundaries,
)
from formcurve.llm.token_counts import count_tokens
from formcurve.llm.token_store import read_token_store, lookup_tokens, write_token_store
from formcurve.llm.vocabulary import Encoder, read_vocabulary, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_noisy_text,
    generate_prose,
)

BYTES, WORDS = map(vocabulary_path, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER))
BYTE_RANKS_PATH = vocabulary_path(queries.BYTE_RANKS)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_noisy_text(seed, 1500) for seed in range(12)),
    generate_prose(1, 60_000),
]


def encode_unchunked(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def ranked():
    lines = map(bytes.split, Path(BYTE_RANKS_PATH).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_memoized_encoder_matches_unchunked_encoding(path, monkeypatch):
    monkeypatch.setattr(vocabulary, "MEMO_WORDS", 500)
    encoder = Encoder(read_vocabulary(path))
    for texts in (
        EDGE_CASE_TEXTS,
        [""],
        [generate_noisy_text(seed, seed % 60) for seed in range(3000)],
        EDGE_CASE_TEXTS,
    ):
        ids, offsets = encoder.encode(
            pa.array([(text or "").encode() for text in texts])
        )
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == encode_unchunked(path, texts)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_chunked_token_counts_match_unchunked_counts(spark, path):
    unalignable = [
        "ab" * 4000,
        "x " + " " * 3000 + "y",
        generate_prose(2, 50) + "漢" * 900 + generate_prose(3, 50),
    ]
    texts = [*TEXTS, *unalignable, TEXTS[-2], TEXTS[-2]]
    ids = [*range(len(texts) - 2), None, len(TEXTS) - 2]
    counts_df = count_tokens(
        create_documents_df(spark, texts, ids), path, chunk_chars=300, overlap_chars=64
    )
    sizes = [len((text or "").encode()) for text in texts]
    expected = zip(ids, sizes, map(len, encode_unchunked(path, texts)))
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_counts_tokens_when_batch_spans_multiple_slices(spark):
    distinct_texts = [generate_prose(1, 3000), generate_prose(2, 5000), None, "short"]
    num_copies = 100
    assert num_copies * sum(len(text or "") for text in distinct_texts) > 6 << 20
    counts_df = count_tokens(
        create_documents_df(spark, distinct_texts * num_copies).coalesce(1), BYTES
    )
    expected = list(map(len, encode_unchunked(BYTES, distinct_texts))) * num_copies
    assert [row.n_tokens for row in counts_df.orderBy("doc_id").collect()] == expected


def test_chunk_boundaries_align_with_split_pattern(ranked):
    for seed in range(400):
        text = generate_noisy_text(seed, 200)
        chunks = list(split_at_safe_boundaries(text, 1 + seed % 20))
        assert "".join(chunks) == text and len(chunks) > 5
        assert sum(map(ranked.encode_ordinary, chunks), []) == ranked.encode_ordinary(
            text
        )


@pytest.mark.parametrize("packed", [False, True])
def test_bpe_matches_tiktoken_and_round_trips(spark, ranked, packed):
    texts = [*TEXTS, "ab" * 4000, "twice", "twice"]
    ids = [*range(len(TEXTS)), None, 0, 0]
    docs_df = create_documents_df(spark, texts, ids)
    encoded_df = bpe_encode(docs_df, BYTE_RANKS_PATH, piece_chars=40, packed=packed)
    expected = Counter()
    for doc_id, text in zip(ids, texts):
        tokens = ranked.encode_ordinary(text or "")
        expected_token_ids = (
            struct.pack(f"<{len(tokens)}I", *tokens) if packed else tokens
        )
        expected[
            doc_id, len(tokens), tuple(expected_token_ids), (text or "").encode()
        ] += 1
    rows = bpe_decode(encoded_df, BYTE_RANKS_PATH).collect()
    assert (
        bpe_encode(docs_df, BYTE_RANKS_PATH, packed=packed, round_trip=True).collect()
        == rows
    )
    assert (
        Counter((*row[:2], tuple(row.token_ids), bytes(row.decoded)) for row in rows)
        == expected
    )


def test_encodes_very_long_whitespace_run(spark):
    text = "a" + " " * 1_500_000 + "b"
    encoded_df = bpe_encode(
        create_documents_df(spark, [text]), BYTE_RANKS_PATH, packed=True
    )
    assert (
        bytes(bpe_decode(encoded_df, BYTE_RANKS_PATH).first().decoded) == text.encode()
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, ranked):
    partial_char_ids = ranked.encode_ordinary("漢")[:1]
    rows = [
        (partial_char_ids, 1),
        ([], 2),
        (None, 3),
        ([5, None], 4),
        ([-3], 5),
        ([5, 99_999], 6),
    ]
    encoded_df = spark.createDataFrame(rows, "token_ids array<int>, decoded int")
    decoded = [row.decoded for row in bpe_decode(encoded_df, BYTE_RANKS_PATH).collect()]
    assert decoded == [
        ranked.decode_bytes(partial_char_ids),
        b"",
        None,
        None,
        None,
        None,
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2500),
    st.integers(1, 31),
    st.sampled_from([None, [1, 7, 9, 15], [32]]),
)
def test_code_reader_decodes_any_slice_of_ids(count, bits, widths):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 1 << bits, count) >> rng.integers(0, bits, count)
    reader = CodeReader(pa.BufferReader(encode_codes(ids, widths)))
    assert np.array_equal(reader.read(0, count), ids)
    for start, end in np.sort(rng.integers(0, count + 1, (20, 2))).tolist():
        assert np.array_equal(reader.read(start, end - start), ids[start:end])


def test_point_lookup_reads_few_bytes_and_small_ids_encode_compactly():
    ids = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    content, read_sizes = encode_codes(ids), []

    class CountingFile:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return content[offset : offset + size]

    reader = CodeReader(CountingFile())
    assert len(optimal_chunk_widths(ids)) > 1 and len(content) < 1.3 * len(ids)
    read_sizes.clear()
    assert reader.read(int(ids.argmax())).item() == ids.max()
    assert sum(read_sizes) < 100 * len(reader.levels)


def test_store_orders_documents_and_supports_lookup_by_position(spark, tmp_path):
    store_dir = str(tmp_path / "a store 100%")
    texts = [*TEXTS, "b", "a", "no id"]
    ids = [*range(len(TEXTS), 0, -1), -7, -7, None]
    write_token_store(
        create_documents_df(spark, texts, ids),
        store_dir,
        WORDS,
        end_id=2,
        shard_tokens=2000,
    )
    Path(store_dir, "shards", "left-by-a-lost-task.dac").write_bytes(b"half")
    sorted_docs = sorted(
        zip(ids, texts), key=lambda row: (row[0] is not None, row[0], row[1])
    )
    stream, expected = [], []
    for (doc_id, _), tokens in zip(
        sorted_docs, encode_unchunked(WORDS, [text for _, text in sorted_docs])
    ):
        expected.append((doc_id, len(stream), len(tokens) + 1, [*tokens, 2]))
        stream += [*tokens, 2]
    assert (
        list(map(tuple, read_token_store(spark, store_dir).orderBy("start").collect()))
        == expected
    )
    valid_positions = [*range(0, len(stream), 997), len(stream) - 1]
    positions_df = spark.createDataFrame(
        zip([*valid_positions, 0, -1, None, len(stream)]), "position long"
    )
    assert sorted(map(tuple, lookup_tokens(positions_df, store_dir).collect())) == [
        (position, stream[position]) for position in valid_positions
    ]


def test_empty_tables(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    write_token_store(empty_df, str(tmp_path), WORDS, end_id=2)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    assert count_tokens(empty_df, BYTES).collect() == []
    assert (
        bpe_decode(bpe_encode(empty_df, BYTE_RANKS_PATH), BYTE_RANKS_PATH).collect()
        == []
    )
