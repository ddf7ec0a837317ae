"""Data skew helpers that stop a hot key, such as a shared account, from overloading one task."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formcurve.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    aliased_columns,
    window_clause,
)

NUM_SALT_BUCKETS = 1024

# Broadcast threshold for lookup tables. Assumes narrow rows: an ID and one or two values.
MAX_BROADCAST_ROWS = 500_000


def broadcast_or_salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    lookup_row_count: int,
    keys: Sequence[str],
    salt_by: str,
) -> DataFrame:
    """Left-join a lookup table, using a broadcast if it is small and :func:`salted_join` if not."""
    if lookup_row_count <= MAX_BROADCAST_ROWS:
        return fact_df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_join(fact_df, lookup_df, keys, salt_by)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key to a fact table with skewed join keys.

    Fact rows are salted by the hash of ``salt_by``. Each lookup row is replicated only for the
    salts present for its key, so small groups add little overhead and no broadcast is needed.
    """
    salted_df = with_salt(fact_df, salt_by)
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], "left").drop("salt")


def with_group_aggregates(
    fact_df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row using a salted join.

    Unlike a window function, this avoids shuffling a whole group into one partition. Rows with a
    null key match no group and get null aggregates.
    """
    salted_df = with_salt(fact_df, salt_by)
    replicated_df = (
        salted_df.groupBy(*keys)
        .agg(*aliased_columns(salts="collect_set(salt)", **aggregates))
        .selectExpr("* EXCEPT (salts)", "explode(salts) AS salt")
    )
    return salted_df.join(replicated_df, [*keys, "salt"], "left").drop("salt")


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a deterministic, hash-based ``salt`` column that is stable across task retries."""
    return df.selectExpr("*", f"pmod(xxhash64({salt_by}), {NUM_SALT_BUCKETS}) AS salt")


def with_position(
    df: DataFrame, keys: Sequence[str], section_expr: str, order_by: str
) -> DataFrame:
    """Add ``position``, a 1-based row number per group, ordered by section and then ``order_by``.

    Rows are sorted only within their section, then offset by the cumulative row count of the
    preceding sections. Keys and sections must not be null.
    """
    sectioned_df = df.selectExpr("*", f"{section_expr} AS section")
    local_row_number = f"row_number() {window_clause([*keys, 'section'], order_by)}"
    return sectioned_df.join(
        section_offsets(sectioned_df, keys), [*keys, "section"], "left"
    ).selectExpr(
        *df.columns, f"coalesce(rows_before, 0L) + {local_row_number} AS position"
    )


def section_offsets(sectioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each section's row offset as ``rows_before``, omitting each group's first section."""
    preceding_window = window_clause(keys, "section", FRAME_BEFORE_CURRENT_ROW)
    return (
        sectioned_df.groupBy(*keys, "section")
        .count()
        .selectExpr(*keys, "section", f"sum(count) {preceding_window} AS rows_before")
        .filter("rows_before > 0")
    )


def with_read_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``place``, a 1-based row number per group in read order, without a shuffle or sort.

    Keys must be strings, and all rows of a group must be in the same partition.
    """

    def add_row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_counts = Counter()
        for batch in filter(len, batches):
            key_arrays = (batch[key].cast(pa.string()) for key in keys)
            group_keys = pc.binary_join_element_wise(
                *key_arrays, "\0", null_handling="skip"
            )
            runs = pc.run_end_encode(group_keys)
            row_numbers = []
            for group_key, run_length in zip(
                runs.values.to_pylist(), np.diff(runs.run_ends, prepend=0)
            ):
                row_numbers.append(
                    row_counts[group_key] + np.arange(1, run_length + 1, dtype=np.int64)
                )
                row_counts[group_key] += run_length
            yield batch.append_column("place", pa.array(np.concatenate(row_numbers)))

    return df.mapInArrow(
        add_row_numbers, StructType(list(df.schema)).add("place", "long")
    )
