"""Helpers for building small test corpora, including common edge cases for the operators."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SAMPLE_DIR = str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "size key count digest rank salt section position entities names found kind value copies"
    " document row block score n_tokens kept text_key taken_id payload a.b `"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "It's we'll they'RE 's ''s x's'll",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|>.",
    "no break  wide　   \x85 next \x1c sep᠎ x",
    "trailing   \n\n  leading\n",
    "J̌ ǰ Å é. ΟΔΟΣ. İstanbul ß 12,345.6",
    "漢字かな交じり文、句読点。🙂👩‍👩‍👧 \x00 nul",
    "repeated row",
    "repeated row",
]


def read_sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{SAMPLE_DIR}/{table}.parquet").to_pylist()


def generate_prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from synthetic words; different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta vi re do pu".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def generate_noisy_text(seed: int, num_fragments: int) -> str:
    """Generate synthetic text with a high density of token boundary edge cases."""
    fragments = [
        *"ab Z9.,'|<>\n\té 　́漢🙂。",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        " the",
    ]
    return "".join(random.Random(seed).choices(fragments, k=num_fragments))


def create_df_with_conflicting_columns(spark, columns: dict[str, pa.Array]):
    num_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array(["extra"] * num_rows, pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def create_documents_df(spark, texts, ids=None, langs=None, sources=None):
    """Create a documents DataFrame with ``CONFLICTING_COLUMNS``. IDs count from 0 by default."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or ["en"] * len(texts), pa.string()),
        "source": pa.array(sources or ["web"] * len(texts), pa.string()),
    }
    return create_df_with_conflicting_columns(spark, columns)


def by_id(df, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
