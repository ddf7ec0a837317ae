"""Parse activity and weather API responses into typed rows.

Both parsers return accepted and rejected rows together, so a load reads each response once. A
rejected row has a ``reason`` and keeps its text in ``raw_json``. A response that is rejected
entirely produces one row, with ``position`` -1.
"""

from collections.abc import Iterator
from datetime import date
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcurve.functions import json_texts, text, variants
from formcurve.functions.expressions import (
    all_not_null,
    inline_rows,
    literal,
    aliased_columns,
    only_if,
    record,
)
from formcurve.schemas import ACTIVITY_FIELDS, WEATHER_MEASURES
from formcurve.shipping import ship_package

# The earliest date for which activities are requested.
OLDEST_ACTIVITY_DATE = date(2000, 1, 1)

WHOLE_RESPONSE_POSITION = -1

# Strict casts from a JSON scalar's text to each column type. Numbers may be quoted.
CONVERSIONS = {
    "string": str,
    "boolean": "try_cast({} AS boolean)".format,
    "int": text.to_int,
    "double": text.to_double,
    "timestamp_ntz": text.to_wall_clock,
    "timestamp": text.to_instant,
}

ELEMENT_SCHEMA = (
    "payload_id bigint, pulled_at timestamp, position int, response_fault string, raw_json string,"
    " members array<binary>"
)
ELEMENTS_PER_BATCH = 2000


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return parsed_df.filter("reason IS NULL").drop("reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that failed validation."""
    return parsed_df.filter("reason IS NOT NULL")


def parse_activities(
    payloads: DataFrame, newest: date, oldest: date = OLDEST_ACTIVITY_DATE
) -> DataFrame:
    """Parse each response's JSON array into one row per element, using the stored activity types.

    A response is rejected as ``http_error`` or ``bad_body``. An element is rejected as
    ``missing_id``, as ``bad_value`` if a field cannot be cast to its column type, or as
    ``out_of_range`` if its local date is outside ``oldest`` through ``newest``.

    The task that reads a response only splits it. The elements are then repartitioned across all
    tasks, deduplicated to drop redeliveries, and cast. ``raw_json`` holds their exact text.
    """
    ship_package(payloads.sparkSession)
    element_key = ["payload_id", "position"]
    elements = (
        payloads.select("payload_id", "pulled_at", "http_status", "body")
        .mapInArrow(_split_responses, ELEMENT_SCHEMA)
        .repartition(*element_key)
        .dropDuplicates(element_key)
    )
    cast_failures = (
        f"(members[{index}] IS NOT NULL AND typed.{field.column} IS NULL)"
        for index, field in enumerate(ACTIVITY_FIELDS)
    )
    in_range = (
        f"date(typed.start_date_local) BETWEEN {literal(oldest)} AND {literal(newest)}"
    )
    reason_expr = f"""CASE WHEN response_fault IS NOT NULL THEN response_fault
                      WHEN members[0] IS NULL THEN 'missing_id'
                      WHEN {" OR ".join(cast_failures)} THEN 'bad_value'
                      WHEN NOT {in_range} THEN 'out_of_range' END"""
    return elements.selectExpr("*", f"{_typed_fields_expr()} AS typed").selectExpr(
        *element_key,
        "typed.*",
        "raw_json",
        "pulled_at",
        inline_rows({"reason": reason_expr}),
    )


def explode_weather_daily(payloads: DataFrame) -> DataFrame:
    """Explode each response's parallel arrays into one row per day, using the stored weather types.

    Misaligned arrays cannot be partially trusted, so any error rejects the whole response:
    ``http_error``, ``bad_body``, ``missing_array``, ``short_array``, ``bad_date`` or ``bad_value``.
    Measures beyond the last date are ignored.
    """
    measures = {json_field: column for column, json_field in WEATHER_MEASURES.items()}
    responses = variants.with_members(
        payloads.dropDuplicates(["payload_id"]),
        "body",
        whole=("", "struct<>"),
        north=(".latitude", "variant"),
        east=(".longitude", "variant"),
        time=(".daily.time", "array<string>"),
        **{name: (f".daily.{name}", "array<variant>") for name in measures},
    ).withColumns(
        {name: F.expr(f"slice({name}, 1, array_size(time))") for name in measures}
    )
    has_short_array = " OR ".join(
        f"array_size({name}) < array_size(time)" for name in measures
    )
    numeric_values = f"concat(array(north, east), {', '.join(measures)})"
    error_expr = f"""CASE WHEN whole IS NULL THEN 'bad_body'
                     WHEN NOT {all_not_null("time", *measures)} THEN 'missing_array'
                     WHEN {has_short_array} THEN 'short_array'
                     WHEN exists(time, day -> {text.to_date("day")} IS NULL) THEN 'bad_date'
                     WHEN NOT {variants.numbers_or_nulls(numeric_values)} THEN 'bad_value' END"""
    coordinates = aliased_columns(
        latitude="try_cast(north AS double)", longitude="try_cast(east AS double)"
    )
    day_struct = record({"time": "item.time", **measures})
    day_json = f"to_json({day_struct}, map('ignoreNullFields', 'false'))"
    days = _explode_items(
        responses.select("*", *coordinates), ("time", *measures), error_expr
    )
    return days.selectExpr(
        "payload_id",
        "position",
        "location_id",
        "try_cast(item.time AS date) AS weather_date",
        "latitude",
        "longitude",
        *(
            f"try_cast(item.{name} AS double) AS {column}"
            for name, column in measures.items()
        ),
        f"if(response_fault IS NULL, {day_json}, rejected_body) AS raw_json",
        "pulled_at",
        "response_fault AS reason",
    )


def _explode_items(
    responses: DataFrame, array_columns: tuple[str, ...], body_error_expr: str
) -> DataFrame:
    """Explode parallel arrays into one ``item`` per position, or one row for an invalid response."""
    error_expr = f"if(http_status <=> 200, {body_error_expr}, 'http_error')"
    items_expr = only_if(
        "response_fault IS NULL", f"arrays_zip({', '.join(array_columns)})"
    )
    return (
        responses.selectExpr("*", inline_rows({"response_fault": error_expr}))
        .selectExpr(
            "*", f"{only_if('response_fault IS NOT NULL', 'body')} AS rejected_body"
        )
        .selectExpr("*", f"posexplode_outer({items_expr}) AS (index, item)")
        .filter("index IS NOT NULL OR response_fault IS NOT NULL")
        .selectExpr("*", f"coalesce(index, {WHOLE_RESPONSE_POSITION}) AS position")
    )


def _split_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_types = (pa.int32(), pa.string(), pa.string(), pa.list_(pa.binary()))
    column_names = ("position", "response_fault", "raw_json", "members")
    for batch in batches:
        for rows in batched(_iter_elements(batch), ELEMENTS_PER_BATCH):
            response_indices, *columns = zip(*rows)
            output_batch = batch.select(["payload_id", "pulled_at"]).take(
                list(response_indices)
            )
            for name, values, arrow_type in zip(column_names, columns, arrow_types):
                output_batch = output_batch.append_column(
                    name, pa.array(values, arrow_type)
                )
            yield output_batch


def _iter_elements(responses: pa.RecordBatch) -> Iterator[tuple]:
    """Yield (row index, position, error, raw JSON, fields) per element or invalid response."""
    field_names = [field.member for field in ACTIVITY_FIELDS]
    for row_index, (status, body_scalar) in enumerate(
        zip(responses["http_status"], responses["body"])
    ):
        body = body_scalar.as_py()
        succeeded = status.as_py() == 200
        elements = (
            json_texts.split_array(body, field_names) if succeeded and body else None
        )
        if elements is None:
            yield row_index, WHOLE_RESPONSE_POSITION, (
                "bad_body" if succeeded else "http_error"
            ), body, None
        for position, element in enumerate(elements or ()):
            yield row_index, position, None, *element


def _typed_fields_expr() -> str:
    """Build a struct expression that casts each field to its column type, or to null on failure.

    The lambda keeps the thirty casts out of the whole-stage codegen method, which would otherwise
    exceed the JVM's method size limit for compilation.
    """
    field_exprs = {}
    for index, (column, _, data_type) in enumerate(ACTIVITY_FIELDS):
        type_check = (
            f"= '{json_texts.FLAG}'"
            if data_type == "boolean"
            else f"<> '{json_texts.NESTED}'"
        )
        cast_expr = CONVERSIONS[data_type](f"substr(given[{index}], 2)")
        field_exprs[column] = only_if(
            f"left(given[{index}], 1) {type_check}", cast_expr
        )
    return f"transform(array(cast(members AS array<string>)), given -> {record(field_exprs)})[0]"
