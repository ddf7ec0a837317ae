"""Default dates used by the queries."""

from datetime import date

from formcurve.operators.breaks import Segments

# Last dates covered by the stored tables and by the pending deliveries, respectively.
STORED_THROUGH = date(2026, 10, 14)
DELIVERED_THROUGH = date(2026, 10, 21)

# Early 2026 training break: the pre-break period (autumn 2025) and the first post-break day.
WINTER_BREAK = Segments(date(2025, 9, 1), date(2025, 12, 31), date(2026, 3, 1))

# Date and half-open date range used by the diary spot checks.
SPOT_CHECK_DAY = date(2026, 3, 3)
SPOT_CHECK_RANGE = (date(2026, 1, 1), date(2026, 3, 1))
