"""The command line: one command for each job that a scheduler or a person would start."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from formcurve.operators.body import RAW_INPUT_FIELDS
from formcurve.operators.breaks import Segments
from formcurve.operators.goals import collect_mart_goals
from formcurve.plans import checks, ingest, marts, publish
from formcurve.plans import refresh as refreshing
from formcurve.plans.findings import write_findings
from formcurve.plans.imports import import_tables
from formcurve.plans.targets import load_targets
from formcurve.queries.catalog import all_queries
from formcurve.queries.dates import WINTER_BREAK
from formcurve.schemas import schema_ddl
from formcurve.session import build_session
from formcurve.sources.database import Database, DatabaseTable
from formcurve.sources.landing import read_activity_payloads, read_weather_payloads
from formcurve.sources.targets import read_targets
from formcurve.sources.warehouse import Warehouse
from formcurve.streaming.fitness import stream_load_series
from formcurve.streaming.ingest import stream_daily_mart, stream_upsert
from formcurve.streaming.live import stream_live_tables
from formcurve.streaming.progress import stream_weekly_progress
from formcurve.streaming.rides import stream_ride_weather

FEEDS = {
    "activities": ingest.ACTIVITIES,
    "weather": ingest.WEATHER,
    "body": ingest.BODY_LOG,
}
RESPONSE_READERS = {
    "activities": read_activity_payloads,
    "weather": read_weather_payloads,
}
DERIVED_STREAMS = (
    "live-tables",
    "daily-mart",
    "load-series",
    "weekly-progress",
    "ride-weather",
)

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a refresh, the key tests or an entry fail."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("formcurve").setLevel(logging.INFO)
    return options.command(options) or 0


def refresh(options: Options) -> int:
    """Load the responses, rebuild the marts, test them and publish what changed."""
    report = refreshing.run_refresh(
        _get_session(),
        options.input,
        options.warehouse,
        options.as_of,
        options.incremental,
        options.gzip,
    )
    return 0 if report.succeeded else 1


def bootstrap(options: Options) -> int:
    """Set up a new warehouse from responses, athletes and goals alone."""
    report = refreshing.bootstrap(
        _get_session(), options.input, options.warehouse, options.as_of
    )
    return 0 if report.succeeded else 1


def load(options: Options) -> None:
    """Load one kind of delivery from the input folder into its stored table."""
    ingest.ingest(
        _warehouse(options), FEEDS[options.feed], options.input, options.as_of
    )


def load_responses(options: Options) -> None:
    """Load saved JSON responses from one subfolder per athlete or location."""
    responses = RESPONSE_READERS[options.feed](_get_session(), options.folder)
    ingest.load_deliveries(
        _warehouse(options), FEEDS[options.feed], responses, options.as_of
    )


def log_body(options: Options) -> int:
    """Check and store one body measurement, which replaces the athlete's entry for that day."""
    typed = [getattr(options, field) for field in RAW_INPUT_FIELDS]
    entry = (time.time_ns(), options.athlete, datetime.now(), *typed)
    entries = _get_session().createDataFrame([entry], schema_ddl("body_entries"))
    counts = ingest.load_deliveries(
        _warehouse(options), ingest.BODY_LOG, entries, date.today()
    )
    return 1 if counts.rejected else 0


def load_goals(options: Options) -> None:
    """Replace the goal bands by those of a CSV file."""
    load_targets(_warehouse(options), read_targets(_get_session(), options.file))


def load_athletes(options: Options) -> None:
    """Replace the list of athletes and their locations by the input folder's."""
    ingest.load_athletes(_warehouse(options), options.input)


def migrate(options: Options) -> None:
    """Merge the older layouts of the body log into the stored one."""
    ingest.migrate_body_logs(_warehouse(options), options.input)


def import_database(options: Options) -> None:
    """Copy the stored tables out of the relational database that a JSON file describes."""
    settings = json.loads(options.file.read_text())
    tables = [DatabaseTable(**table) for table in settings.pop("tables")]
    import_tables(_warehouse(options), Database(**settings), tables).show()


def build(options: Options) -> None:
    """Rebuild the marts from the stored tables and list what was built."""
    warehouse = _warehouse(options)
    rebuild = marts.refresh_marts if options.incremental else marts.materialize_marts
    rebuild(warehouse, options.as_of)
    marts.describe_models(marts.register_models(warehouse)).show()


def check(options: Options) -> int:
    """Test the keys of the stored marts."""
    results = checks.run_key_tests(_warehouse(options))
    results.show()
    return 0 if checks.marts_pass(results) else 1


def export(options: Options) -> None:
    """Write the stored marts as JSON for the dashboard."""
    write = (
        publish.publish_changes if options.changed_only else publish.export_dashboard
    )
    write(_warehouse(options), options.gzip)


def findings(options: Options) -> None:
    """Run all studies and backtests on the stored marts, and store each athlete's findings."""
    stored = write_findings(_warehouse(options), Segments(*options.segments))
    stored.groupBy("study", "finding").count().orderBy("study", "finding").show()


def stream(options: Options) -> None:
    """Keep a table current from the warehouse's landing folders."""
    warehouse = _warehouse(options)
    every = options.every
    match options.name:
        case "live-tables":
            running = stream_live_tables(warehouse, every=every)
        case "daily-mart":
            running = stream_daily_mart(warehouse, every=every)
        case "load-series":
            running = stream_load_series(warehouse, every=every)
        case "weekly-progress":
            goals = collect_mart_goals(warehouse.table("targets").read())
            running = stream_weekly_progress(warehouse, goals, every=every)
        case "ride-weather":
            running = stream_ride_weather(
                warehouse, warehouse.table("athletes").read(), every
            )
        case feed:
            running = stream_upsert(warehouse, FEEDS[feed], every=every)
    running.awaitTermination()


def query(options: Options) -> None:
    """Run a query over an input folder or a warehouse, and show or save its result."""
    function = all_queries()[options.name]
    takes_date = "as_of" in inspect.signature(function).parameters
    result = function(
        _get_session(),
        options.input,
        **({"as_of": options.as_of} if takes_date else {}),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def queries(_options: Options) -> None:
    """List the queries."""
    for name, function in all_queries().items():
        print(f"{name:36}{inspect.getdoc(function)}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(options: Options) -> Warehouse:
    return Warehouse(_get_session(), options.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    shared = {
        "--input": {"required": True, "help": "folder of input tables"},
        "--warehouse": {
            "required": True,
            "help": "folder of stored tables and exports",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "last day to cover (default: today)",
        },
        "--incremental": {
            "action": "store_true",
            "help": "restate only the days that changed",
        },
        "--gzip": {"action": "store_true", "help": "write the exports as .json.gz"},
    }
    parser = argparse.ArgumentParser(
        prog="formcurve", description="Training analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Options], int | None], *flags: str
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **shared[flag])
        return subparser

    add(refresh, "--input", "--warehouse", "--as-of", "--incremental", "--gzip")
    add(bootstrap, "--input", "--warehouse", "--as-of")
    add(load, "--input", "--warehouse", "--as-of").add_argument("feed", choices=FEEDS)
    loading = add(load_responses, "--warehouse", "--as-of")
    loading.add_argument("feed", choices=RESPONSE_READERS)
    loading.add_argument("folder")
    entering = add(log_body, "--warehouse")
    entering.add_argument("athlete")
    entering.add_argument("weight", help="in kg")
    entering.add_argument("--date", help="default: today")
    entering.add_argument("--body-fat", help="in percent or as a fraction")
    entering.add_argument("--muscle-mass", help="in kg")
    add(load_goals, "--warehouse").add_argument("file")
    add(load_athletes, "--input", "--warehouse")
    add(migrate, "--input", "--warehouse")
    add(import_database, "--warehouse").add_argument("file", type=Path)
    add(build, "--warehouse", "--as-of", "--incremental")
    add(check, "--warehouse")
    add(export, "--warehouse", "--gzip").add_argument(
        "--changed-only",
        action="store_true",
        help="write only files whose records differ",
    )
    add(findings, "--warehouse").add_argument(
        "--segments",
        nargs=3,
        type=date.fromisoformat,
        default=WINTER_BREAK,
        metavar="DATE",
        help="first and last day before a training break, and the first day after it",
    )
    streaming = add(stream, "--warehouse")
    streaming.add_argument("name", choices=(*FEEDS, *DERIVED_STREAMS))
    streaming.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    querying = add(query, "--input", "--as-of")
    querying.add_argument("name", choices=all_queries(), metavar="name")
    querying.add_argument("--save", help="new folder for the result as Parquet")
    add(queries)
    return parser
