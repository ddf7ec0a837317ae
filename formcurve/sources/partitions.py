"""Key and partition specs for warehouse tables."""

from dataclasses import dataclass
from datetime import date

QUARTERS, YEARS = 3, 12

# IDs are range-partitioned by numeric suffix, so a batch of recent IDs touches few partitions.
# The ranges wrap around, which bounds the partition count for any ID distribution.
IDS_PER_RANGE = 1 << 24
ID_RANGES = 1024

# Partition for rows with no numeric ID suffix or a null date.
FALLBACK_PARTITION = -1

# Partition where a write stages the existing rows it may update. Not part of any table version.
OVERFLOW_PARTITION = -2


@dataclass(frozen=True)
class Partitioning:
    """A table's key columns and the ID and date it is partitioned by, all optional.

    The top-level partition must be derivable from the key, since writes replace those partitions
    in full. A period is identified by its first month as YYYYMM, e.g. 202610.
    """

    key: tuple[str, ...] = ()
    by_id: str | None = None
    by_date: str | None = None
    months: int = QUARTERS

    @property
    def columns(self) -> dict[str, str]:
        """The partition columns and their SQL expressions, outermost first."""
        columns = {}
        if self.by_id:
            id_suffix = (
                rf"try_cast(regexp_extract({self.by_id}, r'(\d{{1,18}})\z') AS bigint)"
            )
            columns["id_range"] = f"int({id_suffix} DIV {IDS_PER_RANGE} % {ID_RANGES})"
        if self.by_date:
            first_month = (
                f"month({self.by_date}) - (month({self.by_date}) - 1) % {self.months}"
            )
            columns["period"] = f"100 * year({self.by_date}) + {first_month}"
        exprs = {
            name: f"coalesce({expr}, {FALLBACK_PARTITION})"
            for name, expr in columns.items()
        }
        return exprs or {"part": "0"}

    @property
    def outermost(self) -> str:
        return next(iter(self.columns))

    def period_of(self, day: date) -> int:
        return 100 * day.year + day.month - (day.month - 1) % self.months


def first_day(period: int) -> date:
    """Return the start date of a period."""
    return date.min if period == FALLBACK_PARTITION else date(*divmod(period, 100), 1)
