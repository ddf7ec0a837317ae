"""Use a Bloom filter to separate non-matching rows before they are shuffled for a join."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions.expressions import aliased_columns

# Each key sets four bits in one 64-bit word of the Bloom filter, which is capped at 16 MB.
KEYS_PER_WORD = 4
MAX_WORDS = 1 << 21
BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int((sieve_hash >> {6 * n}) & 63))" for n in range(4)
)


def split_by_bloom_filter(
    df: DataFrame,
    keys: DataFrame,
    key_count: int | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that might match one of the keys and rows that definitely do not.

    ``df`` is not shuffled. The first result includes a few false positives, and more once the
    filter saturates, so an exact join must follow. Without ``key_count``, ``keys`` is read twice.

    Each use of either result rescans ``df``. To scan it once, pass ``materialize``: it receives all
    rows, flagged with ``is_near``, writes them, and returns those to keep in the results.
    """
    key_count = keys.count() if key_count is None else key_count
    word_count = min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
    dtypes = dict(df.dtypes)
    key_sql = ", ".join(f"try_cast({name} AS {dtypes[name]})" for name in keys.columns)

    def with_hash_columns(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.selectExpr("*", f"xxhash64({key_sql}) AS sieve_hash")
        return hashed_df.selectExpr(
            "*", f"pmod(sieve_hash >> 24, {word_count}) AS sieve_word"
        )

    bloom_filter = (
        with_hash_columns(keys)
        .groupBy("sieve_word")
        .agg(*aliased_columns(sieve_bits=f"bit_or({BLOOM_MASK_EXPR})"))
    )
    joined_df = with_hash_columns(df).join(
        F.broadcast(bloom_filter), "sieve_word", "left"
    )
    may_match = f"(({BLOOM_MASK_EXPR}) & ~coalesce(sieve_bits, 0L)) = 0"
    flagged_df = joined_df.select(*df.columns, *aliased_columns(is_near=may_match))
    if materialize:
        flagged_df = materialize(flagged_df)
    return (
        flagged_df.filter("is_near")[df.columns],
        flagged_df.filter("NOT is_near")[df.columns],
    )
