"""Warehouse directory layout for tables, quarantined records, landing zones and models."""

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from formcurve.schemas import LAYOUTS, schema_ddl
from formcurve.sources.files import HadoopFiles, session_folder
from formcurve.sources.partitions import YEARS, Partitioning
from formcurve.sources.table import Table

log = logging.getLogger(__name__)

DAILY_PARTITIONING = Partitioning(
    ("athlete_id", "calendar_date"), by_date="calendar_date"
)
WEEKLY_PARTITIONING = Partitioning(("athlete_id", "week_start"), by_date="week_start")

PARTITIONINGS = {
    "activities_raw": Partitioning(
        ("activity_id",), "activity_id", "start_date_local", YEARS
    ),
    "weather_raw": Partitioning(
        ("location_id", "weather_date"), by_date="weather_date"
    ),
    "body_log_raw": Partitioning(("athlete_id", "log_date"), by_date="log_date"),
    "load_series": DAILY_PARTITIONING,
    "daily": DAILY_PARTITIONING,
    "weekly": WEEKLY_PARTITIONING,
    "monthly": Partitioning(("athlete_id", "month"), by_date="month", months=YEARS),
    "yearly": Partitioning(
        ("athlete_id", "year"), by_date="make_date(year, 1, 1)", months=YEARS
    ),
    "live_load_series": DAILY_PARTITIONING,
    "weekly_progress": WEEKLY_PARTITIONING,
    "ride_weather": Partitioning(
        ("activity_id",), "activity_id", "activity_date", YEARS
    ),
}


def input_path(input_dir: str, table_name: str, extension: str = "parquet") -> str:
    """Return the path of a table in an input directory."""
    return f"{input_dir.rstrip('/')}/{table_name}.{extension}"


@dataclass(frozen=True)
class Warehouse:
    """All job outputs, under a single root directory on storage shared by the executors."""

    spark: SparkSession
    root: str
    _tables: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Create an empty, session-scoped warehouse in the shared work directory."""
        return cls(spark, session_folder(spark, prefix))

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    def new_path(self, *parts: str) -> str:
        """Return a unique path under the given directory."""
        return self.path(*parts, uuid.uuid4().hex)

    def table(self, name: str) -> Table:
        if name not in self._tables:
            partitioning = PARTITIONINGS.get(name, Partitioning())
            self._tables[name] = Table(
                self.spark, self.path("tables", name), partitioning
            )
        return self._tables[name]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def create_missing(self, *names: str) -> None:
        """Create an empty table for each named input table that does not exist yet."""
        for name in names:
            if not self.table(name).exists:
                nulls = (
                    f"NULL::{dtype} AS {column}"
                    for column, dtype in LAYOUTS[name].items()
                )
                self.table(name).replace(
                    self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
                )
                log.info("Created the empty table %s", name)

    def start_from(self, input_dir: str, *names: str) -> None:
        """Bootstrap missing tables from ``input_dir``, or create them empty if not found there."""
        fs = HadoopFiles(self.spark)
        for name in names:
            table = self.table(name)
            source_path = input_path(input_dir, name)
            if not table.exists and fs.exists(source_path):
                table.adopt(source_path, schema_ddl(name))
        self.create_missing(*names)
