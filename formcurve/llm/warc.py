"""Write web pages as WARC 1.1 archives, and read archives in parallel byte ranges.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so the
reader validates the chain of record boundaries. Each task emits every candidate in its range with
the offset of its successor. Pointer jumping then keeps only the candidates reachable from the start
of the file: first within each range, then across ranges in a logarithmic number of joins.
In a compressed archive the candidates are gzip members, which are validated the same way.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcurve.functions.expressions import literal, aliased_columns
from formcurve.llm.gzip_members import GzipRange, is_compressed
from formcurve.llm.tasks import (
    SLICE_BYTES,
    ColumnBatch,
    file_system,
    checkpoint_rows,
    map_batches,
    scratch,
    repartition_for_parallelism,
    step_settings,
)
from formcurve.operators.skew import salted_join, broadcast_or_salted_join

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?=\r\n)", re.IGNORECASE
)

# Maps output columns to lowercase WARC header field names.
HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to-page-id",
}
RECORD_COLUMN_TYPES = {
    "path": "string",
    "offset": "long",
    "stated_bytes": "long",
    "payload": "binary",
} | {column: "string" for column in HEADER_FIELDS}

# Consecutive records as (offset, successor offset, header, content block) tuples.
RecordChain = Iterator[tuple[int, int, bytes, bytes]]


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 100_000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is the response and the others are revisits without a payload. ``captured_at`` is an ISO 8601
    timestamp. Each part file is an archive committed by Spark's writer, so task retries are safe.

    A null html becomes an empty payload, and a null url becomes ``about:blank``. A page with a null
    id is always a response, and duplicate rows produce duplicate records. Other columns are ignored.
    """
    url = "coalesce(CAST(url AS STRING), 'about:blank')"
    payloads = pages.select(
        *aliased_columns(
            page_id="CAST(page_id AS LONG)",
            url=rf"replace(replace(replace({url}, '\r', '%0D'), '\n', '%0A'), ' ', '%20')",
            payload="coalesce(CAST(html AS STRING), '')",
        )
    )
    # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
    payloads = payloads.selectExpr(
        "*", "sha1(payload) AS digest", "xxhash64(payload) AS checksum"
    )
    with scratch() as materialize, step_settings(pages.sparkSession):
        large_pages = materialize(
            payloads.filter(
                f"page_id IS NOT NULL AND octet_length(payload) >= {min_revisit_bytes}"
            ).drop("payload")
        )
        revisits = materialize(_find_revisits(large_pages))
        join_keys = ["page_id", "digest", "checksum"]
        records = broadcast_or_salted_join(
            payloads, revisits, revisits.count(), join_keys, "url"
        )
        (
            records.selectExpr(_format_record(captured_at))
            .write.option("maxRecordsPerFile", records_per_file)
            .text(output_dir, compression="none", lineSep=BLANK_LINE.decode())
        )


def _find_revisits(pages: DataFrame) -> DataFrame:
    hash_columns = ["digest", "checksum"]
    originals = (
        pages.groupBy(*hash_columns)
        .agg(*aliased_columns(original_id="max(page_id)", first_id="min(page_id)"))
        .filter("first_id < original_id")
    )
    return (
        salted_join(pages.drop("url"), originals, hash_columns, "page_id")
        .filter("page_id < original_id")
        .select("page_id", *hash_columns, "original_id")
        .distinct()
    )


def _format_record(captured_at: str) -> str:
    """Build the SQL that serializes a record, omitting null fields and the trailing blank line."""
    if_revisit = "if(original_id IS NULL, NULL, {})".format
    http_headers = (
        r"concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ',"
        r" octet_length(payload), '\r\n\r\n')"
    )
    body = "if(original_id IS NULL, payload, '')"
    fields = {
        "WARC-Type": "if(original_id IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": literal(captured_at),
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "WARC-Profile": if_revisit(literal(REVISIT_PROFILE)),
        "WARC-Refers-To": if_revisit(_record_id("original_id")),
        "WARC-Page-ID": "page_id",
        "WARC-Refers-To-Page-ID": "original_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"octet_length({http_headers}) + octet_length({body})",
    }
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return rf"concat(concat_ws('\r\n', 'WARC/1.1', {lines}), '\r\n\r\n', {http_headers}, {body})"


def _record_id(page_id: str) -> str:
    """Build the SQL for a name-based UUID, so that a revisit can derive its response's record id."""
    name_hash = f"md5(concat_ws('/', coalesce(CAST({page_id} AS STRING), url), digest))"
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return (
        f"regexp_replace({name_hash}, '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
    )


def read_warc(
    spark: SparkSession, input_dir: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read all WARC records in a directory, ignoring false record matches inside payloads.

    Archives may be uncompressed or use one gzip member per record, as crawlers write them.

    The columns are ``path``, ``offset``, those in ``HEADER_FIELDS``, ``payload`` (without HTTP
    headers) and ``stated_bytes`` (the HTTP Content-Length). A task loads one range and one record
    at a time. A corrupt or truncated archive fails the job, reporting the file and offset.
    """
    files = (
        spark.read.format("binaryFile")
        .load(input_dir)
        .filter("length > 0")
        .selectExpr(
            "_metadata.file_path AS path",
            f"(length - 1) DIV {split_bytes} AS last_split",
        )
    )
    splits = files.selectExpr(
        "path", "explode(sequence(0, last_split)) AS split"
    ).selectExpr(
        "path",
        f"split * {split_bytes} AS offset",
        f"(split + 1) * {split_bytes} AS stop",
    )
    with scratch() as materialize:
        schema = "path string, offset long, successor long, exit long"
        candidates = materialize(
            map_batches(
                repartition_for_parallelism(splits, "path", "offset"),
                _scan_candidate_records,
                schema,
            )
        )
        reachable = files.selectExpr("path", "0L AS offset")
        jump_targets = (
            candidates.selectExpr("path", "exit AS offset")
            .distinct()
            .unionByName(reachable)
        )
        jumps = candidates.drop("successor").join(
            jump_targets, ["path", "offset"], "left_semi"
        )
        max_hops = files.agg(F.max("last_split")).first()[0] or 0
        for _ in range(max_hops.bit_length()):
            jumps = materialize(jumps)
            newly_reachable = reachable.join(jumps, ["path", "offset"]).selectExpr(
                "path", "exit AS offset"
            )
            reachable = materialize(reachable.unionByName(newly_reachable))
            next_jumps = jumps.selectExpr("path", "offset AS exit", "exit AS next_exit")
            jumps = jumps.join(next_jumps, ["path", "exit"]).selectExpr(
                "path", "offset", "next_exit AS exit"
            )
        entry_points = checkpoint_rows(reachable.filter("offset IS NOT NULL"))
    entry_points = entry_points.selectExpr(
        "*", f"(offset DIV {split_bytes} + 1) * {split_bytes} AS stop"
    )
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in RECORD_COLUMN_TYPES.items()
    )
    records = map_batches(
        repartition_for_parallelism(entry_points, "path", "offset"),
        _read_records,
        schema,
    )
    id_columns = {
        name: F.col(name).try_cast("long") for name in ("page_id", "refers_to")
    }
    return records.withColumns(id_columns)


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.NativeFile, int, int]]:
    for batch in batches:
        for row in batch.to_pylist():
            fs, path = file_system(row["path"])
            with fs.open_input_file(path) as file:
                if row["offset"] < file.size():
                    yield row["path"], file, row["offset"], min(
                        row["stop"], file.size()
                    )


def _read_range_with_headers(file: pa.NativeFile, start: int, stop: int) -> bytes:
    """Read a byte range, with enough lookahead to complete any header that starts inside it."""
    lookahead = 4096
    while stop + lookahead < file.size() and BLANK_LINE not in file.read_at(
        lookahead, stop
    ):
        lookahead *= 4
    return file.read_at(min(stop + lookahead, file.size()) - start, start)


def _scan_candidate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield each candidate record's offset, its successor, and where its chain exits the range.

    ``exit`` is null if the chain breaks inside the range.
    """
    for path, file, start, stop in _open_ranges(batches):
        offsets, successors = (
            np.array(_find_record_links(file, start, stop), np.int64).reshape(-1, 2).T
        )
        indices = np.arange(len(offsets))
        next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        tail_indices = np.where(
            offsets[next_indices] == successors, next_indices, indices
        )
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        yield {
            "path": [path] * len(offsets),
            "offset": offsets,
            "successor": successors,
            "exit": pa.array(
                successors[tail_indices], mask=successors[tail_indices] < stop
            ),
        }


def _find_record_links(
    file: pa.NativeFile, start: int, stop: int
) -> list[tuple[int, int]]:
    if is_compressed(file):
        return list(GzipRange(file, start, stop).members())
    data = _read_range_with_headers(file, start, stop)
    return [
        (start + offset, start + end)
        for offset, _, end in _scan_headers(data, stop - start)
    ]


def _scan_headers(data: bytes, stop: int) -> Iterator[tuple[int, int, int]]:
    """Yield (start, block start, end) offsets of each candidate record starting before ``stop``.

    Searches resume where they ended, so the scan stays linear even for payloads full of magic bytes.
    """
    header_end, length_match = -1, None
    for magic_match in MAGIC.finditer(data):
        start = magic_match.start()
        if start >= stop:
            return
        if start > header_end:
            header_end = data.find(BLANK_LINE, start)
            if header_end < 0:
                return
            length_match = CONTENT_LENGTH.search(data, start, header_end + 2)
        elif length_match and length_match.start() < start:
            length_match = CONTENT_LENGTH.search(data, start, header_end + 2)
        if length_match:
            block_start = header_end + len(BLANK_LINE)
            yield start, block_start, block_start + int(length_match[1]) + len(
                BLANK_LINE
            )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Read consecutive records from each validated entry point to the end of its range."""
    rows, buffered_bytes = [], 0
    for path, file, start, stop in _open_ranges(batches):
        read_chain = (
            _read_compressed_chain if is_compressed(file) else _read_plain_chain
        )
        next_offset = start
        for offset, next_offset, header, block in read_chain(file, start, stop):
            rows.append((path, offset, *_parse_record(header, block)))
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= SLICE_BYTES:
                yield dict(zip(RECORD_COLUMN_TYPES, zip(*rows)))
                rows, buffered_bytes = [], 0
        if next_offset < stop:
            raise ValueError(f"No whole WARC record at byte {next_offset} of {path}")
    if rows:
        yield dict(zip(RECORD_COLUMN_TYPES, zip(*rows)))


def _read_plain_chain(file: pa.NativeFile, start: int, stop: int) -> RecordChain:
    data = _read_range_with_headers(file, start, stop)
    expected_offset = 0
    for offset, block_start, end in _scan_headers(data, stop - start):
        if offset != expected_offset or start + end > file.size():
            continue
        block = data[block_start:end]
        if end > len(data):
            block = file.read_at(end - block_start, start + block_start)
        if not block.endswith(BLANK_LINE):
            return
        yield start + offset, start + end, data[offset:block_start], block[
            : -len(BLANK_LINE)
        ]
        expected_offset = end


def _read_compressed_chain(file: pa.NativeFile, start: int, stop: int) -> RecordChain:
    gzip_range = GzipRange(file, start, stop)
    offset = start
    while offset < stop and (
        successor := gzip_range.inflate(offset, record := bytearray())
    ):
        _, block_start, end = next(_scan_headers(record, 1), (None, None, None))
        if end != len(record) or not record.endswith(BLANK_LINE):
            return
        header = record[:block_start]
        block = record[block_start : -len(BLANK_LINE)]
        yield offset, successor, bytes(header), bytes(block)
        offset = successor


def _parse_record(header: bytes, block: bytes) -> tuple:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n"))
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    length_match = None
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, block = block.partition(BLANK_LINE)
        length_match = CONTENT_LENGTH.search(http_headers + BLANK_LINE)
    return (
        length_match and int(length_match[1]),
        block,
        *map(fields.get, HEADER_FIELDS.values()),
    )
