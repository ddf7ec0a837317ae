"""Row-by-row Python reference for the parsing and upsert rules, used to verify Spark results."""

import json
import math
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

from formcurve.queries.dates import DELIVERED_THROUGH
from formcurve.schemas import ACTIVITY_FIELDS, LAYOUTS, WEATHER_MEASURES
from tests.support import Row, InputTables, collect_rows


def parse_strict_json(text: str | None):
    """Parse a complete JSON document, returning None if it is missing or invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def with_parsed_json(rows) -> list[Row]:
    """Parse ``raw_json`` in each row so that comparisons ignore JSON formatting."""
    return [
        row | {"raw_json": parse_strict_json(row["raw_json"]) or row["raw_json"]}
        for row in collect_rows(rows)
    ]


def deduplicate_by_key(rows: list[Row], key: str) -> list[Row]:
    return list({row[key]: row for row in rows}.values())


def cast_json_value(value, data_type: str):
    """Cast a JSON value to a column type, raising ValueError if the cast is invalid."""
    if value is None:
        return None
    if isinstance(value, list | dict):
        raise ValueError(value)
    if data_type == "string":
        return value if isinstance(value, str) else json.dumps(value)
    if isinstance(value, bool) != (data_type == "boolean"):
        raise ValueError(value)
    if data_type == "boolean":
        return value
    if data_type.startswith("timestamp"):
        if not isinstance(value, str) or "T" not in value:
            raise ValueError(value)
        timestamp = datetime.fromisoformat(value)
        return timestamp.replace(
            tzinfo=None if data_type == "timestamp_ntz" else timestamp.tzinfo or UTC
        )
    number = float(value)
    if not math.isfinite(number):
        raise ValueError(value)
    if data_type == "int" and not (number.is_integer() and -(2**31) <= number < 2**31):
        raise ValueError(value)
    return int(number) if data_type == "int" else number


def parse_activities(payloads: list[Row]) -> tuple[list[Row], list[Row]]:
    """Parse activity payloads into accepted and rejected rows."""
    accepted, rejected = [], []
    for payload in deduplicate_by_key(payloads, "payload_id"):
        elements = parse_strict_json(payload["body"])
        source_key = {"payload_id": payload["payload_id"], "position": -1}
        if payload["http_status"] != 200 or not isinstance(elements, list):
            reason = "bad_body" if payload["http_status"] == 200 else "http_error"
            rejected.append(source_key | {"activity_id": None, "reason": reason})
            continue
        for position, element in enumerate(elements):
            source_key["position"] = position
            if not isinstance(element, dict) or element.get("id") is None:
                rejected.append(
                    source_key | {"activity_id": None, "reason": "missing_id"}
                )
                continue
            try:
                row = {
                    f.column: cast_json_value(element.get(f.member), f.type)
                    for f in ACTIVITY_FIELDS
                }
            except ValueError:
                rejected.append(
                    source_key | {"activity_id": element["id"], "reason": "bad_value"}
                )
                continue
            start = row["start_date_local"]
            if start and not date(2000, 1, 1) <= start.date() <= DELIVERED_THROUGH:
                rejected.append(
                    source_key
                    | {"activity_id": element["id"], "reason": "out_of_range"}
                )
                continue
            source_metadata = {
                "raw_json": json.dumps(element),
                "pulled_at": payload["pulled_at"],
            }
            accepted.append(source_key | row | source_metadata)
    return accepted, rejected


def explode_weather(payloads: list[Row]) -> list[Row]:
    def to_float(value) -> float | None:
        if value is not None and type(value) not in (int, float):
            raise ValueError(value)
        return value if value is None else float(value)

    def iter_daily_rows(payload: Row, body: dict):
        arrays = {
            name: body["daily"][name] for name in ("time", *WEATHER_MEASURES.values())
        }
        for position, day in enumerate(arrays["time"]):
            values = {name: array[position] for name, array in arrays.items()}
            yield {
                "payload_id": payload["payload_id"],
                "position": position,
                "location_id": payload["location_id"],
                "weather_date": parse_iso_date(day),
                "latitude": to_float(body.get("latitude")),
                "longitude": to_float(body.get("longitude")),
                **{
                    column: to_float(values[name])
                    for column, name in WEATHER_MEASURES.items()
                },
                "raw_json": json.dumps(values),
                "pulled_at": payload["pulled_at"],
            }

    rows = []
    for payload in deduplicate_by_key(payloads, "payload_id"):
        if payload["http_status"] == 200:
            try:
                rows += list(
                    iter_daily_rows(payload, parse_strict_json(payload["body"]))
                )
            except (LookupError, TypeError, ValueError):
                continue
    return rows


def parse_iso_date(text: str) -> date:
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(text)
    return date.fromisoformat(text)


def validate_entry(entry: Row) -> Row:
    decimal_context = Context(prec=1000, rounding=ROUND_HALF_UP)

    def parse_measurement(
        text: str, low: int, high: int, step: str, allow_fraction: bool = False
    ) -> Decimal:
        if not re.fullmatch("[-+.0-9eE]+", text):
            raise ValueError(text)
        value = Decimal(text)
        if allow_fraction and value < 1:
            value = decimal_context.quantize(
                decimal_context.multiply(value, 100), Decimal("0.1")
            )
        if not low <= value <= high:
            raise ValueError(text)
        return decimal_context.quantize(value, Decimal(step))

    entered_at = entry["entered_at"]
    parsers = {
        "date": (
            "log_date",
            lambda text: parse_iso_date(text) if text else entered_at.date(),
        ),
        "weight": ("weight_kg", lambda text: parse_measurement(text, 30, 300, "0.01")),
        "body_fat": (
            "body_fat_pct",
            lambda text: text and parse_measurement(text, 1, 90, "0.1", True),
        ),
        "muscle_mass": (
            "muscle_mass_kg",
            lambda text: text and parse_measurement(text, 10, 150, "0.01"),
        ),
    }
    values = {column: None for column, _ in parsers.values()}
    reasons = ["no_athlete"] if entry["athlete_id"] is None else []
    for field, (column, parse) in parsers.items():
        try:
            values[column] = parse((entry.get(f"{field}_text") or "").strip()) or None
        except (ValueError, InvalidOperation):
            reasons.append(f"bad_{field}")
    return {
        "entry_id": entry["entry_id"],
        "athlete_id": entry["athlete_id"],
        **(dict.fromkeys(values) if reasons else values),
        "logged_at": entered_at,
        "reject_reason": reasons[0] if reasons else None,
    }


def upsert_rows(
    table: str,
    existing_rows: list[Row],
    batch: list[Row],
    key_columns,
    order_by,
    immutable_columns=(),
) -> list[Row]:
    merged = {tuple(row[name] for name in key_columns): row for row in existing_rows}
    for row in sorted(batch, key=lambda row: [row[name] for name in order_by]):
        row_key = tuple(row[name] for name in key_columns)
        immutable_values = {
            name: merged.get(row_key, row)[name] for name in immutable_columns
        }
        merged[row_key] = row | immutable_values
    return [{name: row[name] for name in LAYOUTS[table]} for row in merged.values()]


def load_expected_table(tables: InputTables, table: str) -> list[Row]:
    """Return the expected rows of a table after upserting its incoming records."""
    existing_rows = tables.rows(table)
    order_by = ("pulled_at", "payload_id", "position")
    if table == "activities_raw":
        batch, _ = parse_activities(tables.rows("activity_payloads"))
        return upsert_rows(
            table, existing_rows, batch, ["activity_id"], order_by, ["athlete_id"]
        )
    if table == "weather_raw":
        batch = explode_weather(tables.rows("weather_payloads"))
        key_columns = ["location_id", "weather_date"]
        return upsert_rows(
            table,
            existing_rows,
            batch,
            key_columns,
            order_by,
            ["latitude", "longitude"],
        )
    entries = map(validate_entry, tables.rows("body_entries"))
    batch = [entry for entry in entries if not entry["reject_reason"]]
    return upsert_rows(
        table,
        existing_rows,
        batch,
        ["athlete_id", "log_date"],
        ["logged_at", "entry_id"],
    )


def load_expected_tables(
    tables: InputTables, *table_names: str
) -> dict[str, list[Row]]:
    """Return all input tables, with incoming records upserted into the named ones."""
    return {
        name: (
            load_expected_table(tables, name)
            if name in table_names
            else tables.rows(name)
        )
        for name in LAYOUTS
    }
