"""Incrementally update a stored calendar, recomputing only the days affected by changes.

Each day depends only on earlier days, and a stored row holds all the state the next day needs. Each
athlete therefore resumes from their last valid row: the day before their earliest change, or the
last stored day if nothing changed. If there is no such row, because the change falls on or before
the first day, the athlete's history is fully recomputed.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from formcurve.functions.expressions import literal, aliased_columns
from formcurve.operators.body import daily_body_readings, forward_fill_readings
from formcurve.operators.daily import DAILY_COLUMNS, MartInputs, enrich_days
from formcurve.operators.days import (
    ATHLETE_KEY,
    ATHLETE_DAY_KEY,
    aggregate_daily_activities,
    daily_load,
    with_calendar_date,
)
from formcurve.operators.fitness import (
    SERIES_NAMES,
    SERIES_COLUMNS,
    compute_fitness_fatigue,
)
from formcurve.operators.sieve import split_by_bloom_filter
from formcurve.operators.skew import salted_join, broadcast_or_salted_join
from formcurve.operators.weather import (
    LOCATION_DAY_KEY,
    WEATHER_COLUMNS,
    select_weather_columns,
    with_location,
)
from formcurve.schemas import BODY_READINGS


def find_earliest_changes(*changed_days: DataFrame, stored_through: date) -> DataFrame:
    """Return each changed athlete's earliest change date in the stored range as ``changed_from``.

    Activities determine which days are tracked, so activity changes, and only those, must have a
    ``change_type``. ``removed_from`` and ``added_from`` are the earliest dates of each type.
    """

    def select_change_columns(df: DataFrame) -> DataFrame:
        change_type = "change_type" if "change_type" in df.columns else "string(NULL)"
        return df.select(*ATHLETE_DAY_KEY, *aliased_columns(change_type=change_type))

    aggregations = aliased_columns(
        changed_from="min(calendar_date)",
        removed_from="min(calendar_date) FILTER (WHERE change_type = 'removed')",
        added_from="min(calendar_date) FILTER (WHERE change_type = 'added')",
    )
    changes = reduce(DataFrame.unionByName, map(select_change_columns, changed_days))
    changes_in_range = changes.filter(f"calendar_date <= {literal(stored_through)}")
    return changes_in_range.groupBy("athlete_id").agg(*aggregations)


def get_resume_date(earliest_changes: DataFrame, stored_through: date) -> date:
    """Return the earliest stored date from which any athlete resumes."""
    min_date = earliest_changes.selectExpr("min(changed_from)").first()[0]
    return (
        date.fromordinal(max(min_date.toordinal() - 1, 1))
        if min_date
        else stored_through
    )


@dataclass(frozen=True)
class Restatement:
    """An incremental update of a stored calendar from ``stored_through`` to ``as_of``.

    Neither the calendar nor its inputs need rows before :func:`get_resume_date`. ``touched``, the
    output of :func:`find_earliest_changes`, is counted and joined several times, so it should be
    staged.
    """

    stored: DataFrame
    touched: DataFrame
    stored_through: date
    as_of: date

    def __post_init__(self) -> None:
        if self.as_of < self.stored_through:
            raise ValueError(
                f"Cannot go back from {self.stored_through} to {self.as_of}"
            )

    @cached_property
    def touched_count(self) -> int:
        return self.touched.count()

    def outdated_keys(self) -> DataFrame:
        """Return the stored keys to delete. Days still tracked reappear in the recomputed rows.

        The calendar has no gaps, so this does not need to read it. Only days from a removed
        activity up to the earliest added one can disappear; recomputed rows overwrite the rest.
        """
        end_date = f"coalesce(date_sub(added_from, 1), {literal(self.stored_through)})"
        return self.touched.filter(f"removed_from <= {end_date}").selectExpr(
            "athlete_id",
            f"explode(sequence(removed_from, {end_date})) AS calendar_date",
        )

    def series(self, activities: DataFrame) -> DataFrame:
        """Return the recomputed and new rows for a stored load series."""
        days = self._resumed(daily_load(self._pending_activities(activities)))
        calendar = compute_fitness_fatigue(days, self.as_of)
        return _drop_seed_rows(calendar).select(*ATHLETE_DAY_KEY, *SERIES_COLUMNS)

    def daily(self, inputs: MartInputs) -> DataFrame:
        """Return the recomputed and new rows for a stored daily mart."""
        readings = self._pending(daily_body_readings(inputs.body_log), "calendar_date")
        days = aggregate_daily_activities(self._pending_activities(inputs.activities))
        days = self._resumed(
            days.join(readings, list(ATHLETE_DAY_KEY), "full"), *BODY_READINGS
        )
        calendar = enrich_days(forward_fill_readings(days), inputs, self.as_of)
        return _drop_seed_rows(calendar).selectExpr(*DAILY_COLUMNS)

    def revised_weather(self, athletes: DataFrame, revisions: DataFrame) -> DataFrame:
        """Return the stored mart rows where only the weather changed, with the revised values."""
        weather = select_weather_columns(revisions)
        on_revised_dates = self.stored.drop(*WEATHER_COLUMNS).join(
            weather.select("calendar_date").distinct(), "calendar_date", "left_semi"
        )
        valid_df = self._with_validity(on_revised_dates, "calendar_date").filter(
            "calendar_date <= valid_through"
        )
        flagged_weather = weather.selectExpr("*", "true AS is_revised")
        candidates, _ = split_by_bloom_filter(
            with_location(valid_df, athletes), weather.select(*LOCATION_DAY_KEY)
        )
        joined_df = salted_join(
            candidates, flagged_weather, LOCATION_DAY_KEY, "athlete_id"
        )
        return joined_df.filter("is_revised").selectExpr(*DAILY_COLUMNS)

    def _with_validity(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Add ``valid_through``, the athlete's last stored date that is still valid."""
        changes = self.touched.select("athlete_id", "changed_from")
        return broadcast_or_salted_join(
            df, changes, self.touched_count, ATHLETE_KEY, salt_column
        ).selectExpr(
            "* EXCEPT (changed_from)",
            f"coalesce(date_sub(changed_from, 1), {literal(self.stored_through)}) AS valid_through",
        )

    def _pending(self, df: DataFrame, salt_column: str) -> DataFrame:
        validity_df = self._with_validity(df, salt_column)
        return validity_df.filter("calendar_date > valid_through").drop("valid_through")

    def _pending_activities(self, activities: DataFrame) -> DataFrame:
        dated_activities = with_calendar_date(activities, self.as_of)
        return self._pending(dated_activities, "activity_id").drop("calendar_date")

    def _resumed(self, pending_days: DataFrame, *state_columns: str) -> DataFrame:
        """Union the pending days with each athlete's last valid row, which seeds the series."""
        seed_rows = (
            self._with_validity(self.stored, "calendar_date")
            .filter("calendar_date = valid_through")
            .selectExpr(
                *ATHLETE_DAY_KEY,
                *state_columns,
                *(f"{name} AS provider_{name}" for name in SERIES_NAMES),
                "0L AS activity_count",
                "valid_through",
            )
        )
        return pending_days.unionByName(seed_rows, allowMissingColumns=True)


def _drop_seed_rows(calendar: DataFrame) -> DataFrame:
    return calendar.filter("NOT calendar_date <=> valid_through")
