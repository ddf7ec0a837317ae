"""Upsert new row versions into a target table.

A row takes its immutable (``frozen``) columns from its earliest version and all others from its
latest. Merged rows store the rank of both versions, so the merge is associative, commutative and
idempotent: batches can arrive out of order or be replayed. A target row without ranks is treated
as older than any incoming version.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from formcurve.functions.expressions import literal, aliased_columns, only_if, record
from formcurve.functions.text import timestamp_at_offset
from formcurve.operators.sieve import split_by_bloom_filter
from formcurve.schemas import LAYOUTS

RANK_COLUMNS = ("first_rank", "last_rank")
RANK_TYPE = "struct<micros: bigint, delivery: bigint, position: int>"


@dataclass(frozen=True)
class MergeRule:
    """Merge configuration for a table: its columns, merge key and version-ordering expressions."""

    columns: tuple[str, ...]
    key: tuple[str, ...]
    frozen: tuple[str, ...] = ()
    micros: str = "unix_micros(pulled_at)"
    delivery: str = "payload_id"
    position: str = "position"

    @property
    def mutable(self) -> list[str]:
        return [name for name in self.columns if name not in (*self.key, *self.frozen)]


ACTIVITY_RULE = MergeRule(
    tuple(LAYOUTS["activities_raw"]), ("activity_id",), ("athlete_id",)
)
WEATHER_RULE = MergeRule(
    tuple(LAYOUTS["weather_raw"]),
    ("location_id", "weather_date"),
    ("latitude", "longitude"),
)
BODY_LOG_RULE = MergeRule(
    tuple(LAYOUTS["body_log_raw"]),
    ("athlete_id", "log_date"),
    micros=f"unix_micros({timestamp_at_offset('logged_at')})",
    delivery="entry_id",
    position="0",
)


def merge_batch_rows(
    target_df: DataFrame, batch_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return one merged row, including rank columns, for each key in the batch."""
    matched_df = _with_stored_ranks(target_df, rule).join(
        _distinct_keys(batch_df, rule), list(rule.key), "left_semi"
    )
    versions_df = matched_df.unionByName(_with_batch_ranks(batch_df, rule))
    agg_exprs = aliased_columns(
        earliest=f"min(struct({', '.join(['first_rank', *rule.frozen])}))",
        latest=f"max(struct({', '.join(['last_rank', *rule.mutable])}))",
    )
    return (
        versions_df.groupBy(*rule.key)
        .agg(*agg_exprs)
        .selectExpr(*rule.key, "earliest.*", "latest.*")
        .selectExpr(*rule.columns, *RANK_COLUMNS)
    )


def merge_table(
    target_df: DataFrame, batch_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Merge the batch into the target and return the full table, including rank columns.

    Rows are never deleted, and nulls overwrite existing values. The batch is read more than once,
    so stage it first if it is expensive to compute.
    """
    unmatched_df = target_df.join(
        _distinct_keys(batch_df, rule), list(rule.key), "left_anti"
    )
    return _with_stored_ranks(unmatched_df, rule).unionByName(
        merge_batch_rows(target_df, batch_df, rule)
    )


def upsert(target_df: DataFrame, batch_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the result of :func:`merge_table` without the rank columns.

    A Bloom filter keeps target rows that cannot match the batch out of the shuffle.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(
        target_df, batch_df.select(*rule.key)
    )
    merged_df = merge_table(candidates_df, batch_df, rule).drop(*RANK_COLUMNS)
    return merged_df.unionByName(unmatched_df.select(*rule.columns))


def inherit_ranks(
    replacement_df: DataFrame, target_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Carry target ranks over to replacement rows so that a replayed batch cannot revert them."""
    replacement_rank = record(
        {"micros": rule.micros, "delivery": "bigint(NULL)", "position": "0"}
    )
    ranks_df = _with_stored_ranks(target_df, rule).select(*rule.key, *RANK_COLUMNS)
    last_rank = only_if(
        "last_rank IS NOT NULL", f"greatest(last_rank, {replacement_rank})"
    )
    return replacement_df.join(ranks_df, list(rule.key), "left").selectExpr(
        *rule.columns, "first_rank", f"{last_rank} AS last_rank"
    )


def upsert_activities(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Upsert activities, preserving each activity's original ``athlete_id``."""
    return upsert(target_df, batch_df, ACTIVITY_RULE)


def upsert_weather(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Upsert daily weather records, preserving each record's original coordinates."""
    return upsert(target_df, batch_df, WEATHER_RULE)


def upsert_body_log(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Upsert whole daily body log records, so an omitted reading nulls out the existing value."""
    return upsert(target_df, batch_df, BODY_LOG_RULE)


def audit_activity_upsert(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Dry-run the upsert and report how it would affect each activity in the batch."""
    rule = ACTIVITY_RULE
    compared_cols = [
        name for name in rule.mutable if name not in ("raw_json", "pulled_at")
    ]
    content_struct = f"struct({', '.join(compared_cols)})"
    incoming_df = (
        _with_batch_ranks(batch_df, rule)
        .groupBy("activity_id")
        .agg(
            *aliased_columns(
                versions="count(*)",
                payloads="count(DISTINCT last_rank.delivery)",
                fetched=f"max_by({content_struct}, last_rank)",
                first_athlete="min_by(athlete_id, first_rank)",
                least_athlete="min(athlete_id)",
                greatest_athlete="max(athlete_id)",
            )
        )
    )
    existing_df = target_df.selectExpr(
        "activity_id", "athlete_id", f"{content_struct} AS stored"
    )
    diff_exprs = ", ".join(
        only_if(f"NOT stored.{name} <=> fetched.{name}", literal(name))
        for name in compared_cols
    )
    return (
        incoming_df.join(existing_df, "activity_id", "left")
        .select(
            "*",
            *aliased_columns(
                kept="if(stored IS NULL, first_athlete, athlete_id)",
                all_agree="least_athlete <=> kept AND greatest_athlete <=> kept",
                changed_columns=f"if(stored IS NULL, '', concat_ws(',', {diff_exprs}))",
            ),
        )
        .selectExpr(
            "activity_id",
            "versions",
            "payloads",
            """CASE WHEN stored IS NULL THEN 'inserted'
                    WHEN changed_columns = '' THEN 'unchanged'
                    ELSE 'updated' END AS action""",
            "changed_columns",
            "least_athlete IS NOT NULL AND NOT all_agree AS athlete_conflict",
        )
    )


def _distinct_keys(batch_df: DataFrame, rule: MergeRule) -> DataFrame:
    return batch_df.select(*rule.key).distinct()


def _with_stored_ranks(target_df: DataFrame, rule: MergeRule) -> DataFrame:
    rank_exprs = [
        name if name in target_df.columns else f"cast(NULL AS {RANK_TYPE}) AS {name}"
        for name in RANK_COLUMNS
    ]
    return target_df.selectExpr(*rule.columns, *rank_exprs)


def _with_batch_ranks(batch_df: DataFrame, rule: MergeRule) -> DataFrame:
    rank_expr = record(
        {"micros": rule.micros, "delivery": rule.delivery, "position": rule.position}
    )
    return batch_df.selectExpr(
        *rule.columns, *(f"{rank_expr} AS {name}" for name in RANK_COLUMNS)
    )
