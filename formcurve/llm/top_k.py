"""Exact top-k inner product search using cover trees over both the queries and the data."""

from collections.abc import Iterator
from dataclasses import fields
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from formcurve.functions.expressions import window_clause
from formcurve.llm.cover_tree import CoverTree, build_tree, search_forest
from formcurve.llm.tasks import (
    ColumnBatch,
    checkpoint_rows,
    map_batches,
    scratch,
    slice_batches,
    repartition_for_parallelism,
)

DATA_LEAF_SIZE = 32

# Maximum number of data trees a task keeps in memory while streaming the query trees.
TREES_PER_BUCKET = 16

TREE_SCHEMA_TEMPLATE = (
    "block long, ids array<long>, points array<{}>, first array<long>, count array<long>,"
    " radius array<double>, first_child array<long>, child_count array<long>"
)
TREE_FIELDS = [field.name for field in fields(CoverTree)]


def top_k_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    exclude_own: bool = True,
    query_block: int = 1024,
    data_block: int = 4096,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each is hash-partitioned into blocks by ID, so
    duplicate vectors cause no skew, and a cover tree is built per block. Data trees are grouped
    into buckets (the ``shelf`` column). Each query tree is replicated to every bucket and searches
    its trees in turn, pruning by the best scores so far, so a bucket emits at most ``k`` rows per
    query. ``exclude_own`` excludes matches with the query's own ID. Integer vectors produce exact
    integer scores.

    Ties are broken by ascending ID, and a query with fewer than ``k`` candidates returns fewer
    rows. Rows with a null ID or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by ID, keeping the lexicographically greatest vector. Shorter vectors are
    zero-padded. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries_df, data_df)
    ]
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    with scratch() as stage:
        query_trees_df, _ = _build_forest(
            queries_df, element_type, query_block, leaf_size=1
        )
        data_trees_df, n_blocks = _build_forest(
            data_df, element_type, data_block, DATA_LEAF_SIZE
        )
        parallelism = data_df.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(-(-n_blocks // TREES_PER_BUCKET), min(n_blocks, parallelism))
        tree_expr = f"struct({', '.join(TREE_FIELDS)}) AS tree"
        bucketed_data_df = stage(data_trees_df).selectExpr(
            f"block % {n_buckets} AS shelf", "false AS asks", tree_expr
        )
        replicated_queries_df = stage(query_trees_df).selectExpr(
            f"explode(sequence(0L, {n_buckets - 1}L)) AS shelf",
            "true AS asks",
            tree_expr,
        )
        trees_df = bucketed_data_df.unionByName(replicated_queries_df).repartitionById(
            n_buckets, F.col("shelf").cast("int")
        )
        matches_df = map_batches(
            trees_df.sortWithinPartitions("shelf", "asks"),
            partial(_search_buckets, k=k, exclude_own=exclude_own),
            f"query_id long, vec_id long, score {element_type}",
        )
        rank_expr = (
            f"row_number() {window_clause(['query_id'], 'score DESC, vec_id')} AS rank"
        )
        return checkpoint_rows(
            matches_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
                f"rank <= {k}"
            )
        )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], k: int, exclude_own: bool
) -> Iterator[ColumnBatch]:
    """Buffer each bucket's data trees, then search them with one query tree at a time.

    Input must be sorted by bucket, with data trees before query trees.
    """
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, bucket_rows in groupby(rows, lambda row: row["shelf"].as_py()):
        data_trees = []
        for row in bucket_rows:
            if not row["asks"].as_py():
                data_trees.append(_deserialize_tree(row["tree"]))
            elif data_trees:
                matches = search_forest(
                    _deserialize_tree(row["tree"]), data_trees, k, exclude_own
                ).found()
                yield dict(zip(("query_id", "vec_id", "score"), matches))


def _build_forest(
    df: DataFrame, element_type: str, block_size: int, leaf_size: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one cover tree per block of valid vectors, and the block count."""
    is_finite = "x IS NOT NULL AND abs(CAST(x AS DOUBLE)) < CAST('Infinity' AS DOUBLE)"
    vectors_df = df.selectExpr(
        "CAST(vec_id AS LONG) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
    ).filter("vec_id IS NOT NULL")
    n_blocks = max(1, -(-vectors_df.count() // block_size))
    valid_df = vectors_df.filter(f"forall(embedding, x -> {is_finite})").selectExpr(
        "*", f"pmod(xxhash64(vec_id), {n_blocks}) AS block"
    )
    blocks_df = (
        repartition_for_parallelism(valid_df, "block")
        .groupBy("block", "vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .groupBy("block")
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("vectors"))
    )

    def build_block_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for block in slice_batches(batches, "vectors", size=1):
            ids, embeddings = block["vectors"].flatten().flatten()
            lengths = embeddings.value_lengths().to_numpy()
            values = embeddings.flatten().to_numpy()
            points = np.zeros((len(ids), lengths.max()), values.dtype)
            points[np.arange(points.shape[1]) < lengths[:, None]] = values
            tree = build_tree(ids.to_numpy(), points, leaf_size)
            serialized_tree = {
                name: [getattr(tree, name).ravel()] for name in TREE_FIELDS
            }
            yield serialized_tree | {"block": block["block"]}

    return (
        map_batches(
            blocks_df, build_block_trees, TREE_SCHEMA_TEMPLATE.format(element_type)
        ),
        n_blocks,
    )


def _deserialize_tree(row: pa.StructScalar) -> CoverTree:
    tree_arrays = {name: row[name].values.to_numpy() for name in TREE_FIELDS}
    points = tree_arrays["points"].reshape(
        len(tree_arrays["ids"]), len(tree_arrays["points"]) // len(tree_arrays["ids"])
    )
    return CoverTree(**tree_arrays | {"points": points})
