"""Store a corpus as a single sharded stream of token IDs with random access to any token.

A store is a directory. ``shards/`` holds files of directly addressable codes, and ``index/`` is a
Parquet table with one row per shard: its position in the stream, document IDs and document lengths.
Each task attempt writes to unique file names and Spark commits the index, so executor loss or a
task retry leaves, at worst, orphaned files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from formcurve.functions.expressions import FRAME_THROUGH_CURRENT_ROW, window_clause
from formcurve.llm import arrays
from formcurve.llm.addressable_codes import CodeReader, encode_codes
from formcurve.llm.tasks import (
    TEXT_BYTES,
    ColumnBatch,
    file_system,
    map_batches,
    slice_batches,
    repartition_for_parallelism,
    step_settings,
)
from formcurve.llm.vocabulary import encoder_for, read_vocabulary
from formcurve.sources.files import HadoopFiles

INDEX_SCHEMA = "part int, shard int, file string, n_tokens long, doc_ids array<long>, lengths array<long>"

# Token IDs decoded per read, and the bin size for the range join of positions to shards.
READ_TOKENS = 1 << 19
CELL_TOKENS = 1 << 22


def write_token_store(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
    widths: list[int] | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token IDs in ascending ``doc_id`` order.

    A shard is closed soon after it reaches ``shard_tokens`` tokens, and documents are never split
    across shards. By default, chunk ``widths`` are chosen to minimize each shard's size. An
    existing store is never overwritten.

    A null or empty text is stored as just ``end_id``. Null document IDs sort first, and rows with
    duplicate IDs are all stored, ordered by text. Empty input produces an empty store. Other
    columns are ignored.
    """
    spark = docs_df.sparkSession
    hadoop_fs = HadoopFiles(spark)
    hadoop_fs.make_folder(f"{store_dir}/shards")
    shard_dir = _shard_folder(spark, store_dir)
    definition = read_vocabulary(tokenizer_path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_id, slices in enumerate(
            _encode_shards(batches, definition, end_id, shard_tokens)
        ):
            doc_ids, token_ids, lengths = zip(*slices)
            token_ids = np.concatenate(token_ids)
            lengths = np.concatenate(lengths)
            name = f"{partition_id:06}-{shard_id:04}-{uuid.uuid4().hex}.dac"
            fs, path = file_system(f"{shard_dir}/{name}")
            with fs.open_output_stream(path) as file:
                file.write(encode_codes(token_ids, widths))
            yield {
                "part": [partition_id],
                "shard": [shard_id],
                "file": [name],
                "n_tokens": [len(token_ids)],
                "doc_ids": arrays.list_array(
                    pa.concat_arrays(doc_ids), [0, len(lengths)]
                ),
                "lengths": [lengths],
            }

    texts_df = docs_df.selectExpr("CAST(doc_id AS LONG) AS doc_id", TEXT_BYTES)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = texts_df.repartitionByRange(
        shuffle_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    with step_settings(spark):
        map_batches(sorted_df, write_shards, INDEX_SCHEMA).write.parquet(
            f"{store_dir}/index"
        )


def read_token_store(
    spark: SparkSession, store_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``token_ids``.

    Token IDs are returned as an array, or as little-endian uint32 bytes if ``packed`` is set.
    """
    shard_dir = _shard_folder(spark, store_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for shard in slice_batches(batches, "lengths", size=1):
            doc_ids = shard["doc_ids"].flatten()
            offsets = arrays.lengths_to_offsets(shard["lengths"].flatten().to_numpy())
            slice_starts = np.flatnonzero(
                np.diff(offsets[:-1] // READ_TOKENS, prepend=-1)
            )
            with _open_shard(shard_dir, shard["file"][0].as_py()) as reader:
                for start, stop in zip(slice_starts, [*slice_starts[1:], len(doc_ids)]):
                    slice_offsets = offsets[start : stop + 1]
                    token_ids = reader.read(
                        int(slice_offsets[0]), int(slice_offsets[-1] - slice_offsets[0])
                    )
                    yield {
                        "doc_id": doc_ids[start:stop],
                        "start": shard["start"][0].as_py() + slice_offsets[:-1],
                        "n_tokens": np.diff(slice_offsets),
                        "token_ids": arrays.id_column(
                            token_ids, slice_offsets - slice_offsets[0], packed
                        ),
                    }

    schema = (
        f"doc_id long, start long, n_tokens long, token_ids {arrays.id_type(packed)}"
    )
    return map_batches(
        repartition_for_parallelism(_read_shard_index(spark, store_dir), "file"),
        read_shards,
        schema,
    )


def lookup_tokens(positions_df: DataFrame, store_dir: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct stream ``position``, decoding only those tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions_df.sparkSession
    shard_bins_df = _read_shard_index(spark, store_dir).selectExpr(
        "file",
        "start",
        "n_tokens",
        f"explode(sequence(start DIV {CELL_TOKENS}, (start + n_tokens) DIV {CELL_TOKENS})) AS cell",
    )
    distinct_positions_df = positions_df.selectExpr(
        "CAST(position AS LONG) AS position"
    ).distinct()
    requests_df = (
        distinct_positions_df.selectExpr(
            "position", f"position DIV {CELL_TOKENS} AS cell"
        )
        .join(shard_bins_df, "cell")
        .filter("position >= start AND position < start + n_tokens")
        .selectExpr("file", "position", "position - start AS place")
        .sortWithinPartitions("position")
    )
    lookup_func = partial(_lookup_token_batches, shards=_shard_folder(spark, store_dir))
    return map_batches(requests_df, lookup_func, "position long, token_id int")


def _lookup_token_batches(
    batches: Iterator[pa.RecordBatch], shards: str
) -> Iterator[ColumnBatch]:
    for batch in batches:
        token_ids = []
        for name, requests in groupby(
            batch.to_pylist(), lambda request: request["file"]
        ):
            with _open_shard(shards, name) as reader:
                token_ids += [
                    reader.read(request["place"]).item() for request in requests
                ]
        yield {"position": batch["position"], "token_id": token_ids}


def _encode_shards(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, shard_tokens: int
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield one list of (document IDs, token IDs, lengths) slices per shard."""
    slices, buffered_tokens = [], 0
    for batch in slice_batches(batches, size=min(shard_tokens, 4 << 20)):
        token_ids, offsets = encoder_for(definition).encode(batch["text"])
        doc_ids = pa.concat_arrays(
            [batch["doc_id"]]
        )  # Copy so the batch's texts can be freed.
        slices.append(
            (doc_ids, np.insert(token_ids, offsets[1:], end_id), np.diff(offsets) + 1)
        )
        buffered_tokens += len(token_ids) + len(doc_ids)
        if buffered_tokens >= shard_tokens:
            yield slices
            slices, buffered_tokens = [], 0
    if slices:
        yield slices


def _read_shard_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the index and add each shard's ``start`` offset.

    The unpartitioned running sum processes only one total per writer task.
    """
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{store_dir}/index")
    partitions_df = index_df.groupBy("part").sum("n_tokens").toDF("part", "total")
    partitions_df = partitions_df.selectExpr(
        "part",
        f"sum(total) {window_clause([], 'part', FRAME_THROUGH_CURRENT_ROW)} - total AS part_start",
    )
    offset_in_partition = f"sum(n_tokens) {window_clause(['part'], 'shard', FRAME_THROUGH_CURRENT_ROW)} - n_tokens"
    return index_df.join(partitions_df, "part").selectExpr(
        "*", f"part_start + {offset_in_partition} AS start"
    )


def _shard_folder(spark: SparkSession, store_dir: str) -> str:
    return quote(HadoopFiles(spark).absolute(f"{store_dir}/shards"), safe=":/@")


@contextmanager
def _open_shard(shards: str, name: str) -> Iterator[CodeReader]:
    fs, path = file_system(f"{shards}/{name}")
    with fs.open_input_file(path) as file:
        yield CodeReader(file)
