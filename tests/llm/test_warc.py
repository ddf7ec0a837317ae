"""Test that WARC archives round-trip exactly, even when payloads look like WARC records."""

import gzip
import random
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from formcurve.llm import queries
from formcurve.llm.warc import read_warc, write_warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    generate_prose,
    create_df_with_conflicting_columns,
)

NOON_TIMESTAMP = "2026-01-01T12:00:00Z"


def record(block: str, content_length: int | None = None) -> str:
    """Build a synthetic WARC record to write to an archive or embed in a payload."""
    size = len(block.encode()) if content_length is None else content_length
    return f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:  {size}\r\n\r\n{block}\r\n\r\n"


def create_pages_df(spark, rows):
    column_types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    columns = {
        name: pa.array([r[i] for r in rows], column_types[name])
        for i, name in enumerate(column_types)
    }
    return create_df_with_conflicting_columns(spark, columns)


@pytest.mark.parametrize("split_bytes", [701, 1 << 20])
def test_round_trip_with_forged_records_in_payloads(spark, tmp_path, split_bytes):
    forged_payloads = [
        record("inner") * 200,
        record(record(record("nested"))),
        record("ends with the real record")[:-4],
        record("claims too much", 5000),
        "WARC/1.1\r\n" * 300,
    ]
    duplicates = [*["x" * 1000] * 3, *["y" * 999] * 2]
    texts = [*duplicates, *forged_payloads, *EDGE_CASE_TEXTS, generate_prose(1, 3000)]
    rows = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    forged_url = "a\r\n\r\nWARC/1.1 " + "u" * 9000
    rows += [rows[0], rows[2], (None, None, "x" * 1000), (99, forged_url, "z")]
    archive_dir = str(tmp_path / "an archive")
    write_warc(create_pages_df(spark, rows).coalesce(2), archive_dir, NOON_TIMESTAMP)
    results = read_warc(spark, archive_dir, split_bytes).collect()
    actual = Counter(
        (r.page_id, r.refers_to, bytes(r.payload), r.stated_bytes) for r in results
    )
    assert actual == Counter(
        (page_id, *((2, b"") if page_id in (0, 1) else (None, data)), len(data))
        for page_id, _, text in rows
        for data in [(text or "").encode()]
    )
    records = {row.page_id: row for row in results}
    assert records[1].record_type == "revisit"
    assert records[1].refers_to_record == records[2].record_id
    assert (records[None].url, records[5].url) == (
        "about:blank",
        "http://example.com/5",
    )


def test_reads_payload_spanning_multiple_splits(spark, tmp_path):
    text = record("quoted") * 60_000
    write_warc(
        create_pages_df(spark, [(1, "a", text), (2, "b", "")]).coalesce(1),
        f"{tmp_path}/w",
        NOON_TIMESTAMP,
    )
    results = read_warc(spark, f"{tmp_path}/w", 1 << 20).orderBy("page_id").collect()
    assert [bytes(row.payload).decode() for row in results] == [text, ""]


@pytest.mark.parametrize(
    "content",
    [
        f"junk{record('a')}",
        f"{record('a')}junk{record('b')}",
        record("a") + record("b" * 200)[:-9],
    ],
    ids=["start", "middle", "end"],
)
def test_malformed_archive_raises(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content.encode())
    with pytest.raises(PythonException, match="No whole WARC record at byte"):
        read_warc(spark, str(tmp_path), 200).collect()


def member(block: bytes, level: int = 6) -> bytes:
    """Build a gzip member containing one WARC record. Level 0 stores the block uncompressed."""
    header = record("", len(block)).encode()[:-4]
    return gzip.compress(header + block + b"\r\n\r\n", level, mtime=0)


@pytest.mark.parametrize("split_bytes", [2503, 1 << 20])
def test_reads_gzip_archive_with_embedded_members_alongside_uncompressed_archive(
    spark, tmp_path, split_bytes
):
    embedded_member = member(b"inner")
    blocks = [
        embedded_member * 200,
        b"",
        embedded_member[:30],
        random.Random(0).randbytes(40_000),
        member(embedded_member, 0),
    ]
    members = [member(block, level) for level in (0, 6) for block in blocks]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "plain.warc").write_bytes(record("plain").encode())
    results = (
        read_warc(spark, str(tmp_path), split_bytes).orderBy("path", "offset").collect()
    )
    expected = [
        *zip(accumulate(map(len, members), initial=0), blocks * 2),
        (0, b"plain"),
    ]
    assert [(row.offset, bytes(row.payload)) for row in results] == expected


@pytest.mark.parametrize(
    "damaged",
    [
        member(b"b")[:-3],
        member(b"b")[:-8] + bytes(8),
        gzip.compress(record("b").encode() * 2),
    ],
    ids=["cut off", "wrong checksum", "two records"],
)
def test_invalid_gzip_member_raises(spark, tmp_path, damaged):
    (tmp_path / "broken.warc.gz").write_bytes(member(b"a") + damaged)
    with pytest.raises(
        PythonException, match=f"No whole WARC record at byte {len(member(b'a'))}"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    write_warc(create_pages_df(spark, []), f"{tmp_path}/w", NOON_TIMESTAMP)
    assert read_warc(spark, f"{tmp_path}/w").collect() == []


def test_sample_matches_duckdb(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{SAMPLE_DIR}/pages.parquet").create_view("pages")
    expected = connection.sql(queries.WARC_ROUND_TRIP_SQL).fetchall()
    assert sorted(
        map(tuple, queries.warc_round_trip(spark, SAMPLE_DIR).collect())
    ) == sorted(expected)
