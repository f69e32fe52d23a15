"""Date arithmetic and proration of day counts."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from tallyhouse.functions.sql import SqlFunction, literal

_REFERENCE_MONDAY = date(1970, 1, 5)


class Period(NamedTuple):
    """A date range. Filters include both bounds; weekday counts exclude ``end``."""

    start: date
    end: date

    def spanning(self, other: Period) -> Period:
        """Return the shortest period that covers both this period and ``other``."""
        return Period(min(self.start, other.start), max(self.end, other.end))

    def holds(self, day: str) -> str:
        """Return a SQL predicate testing whether ``day`` falls within the period."""
        return f"({day} >= {literal(self.start)} AND {day} <= {literal(self.end)})"


def _count_weekdays_before(day: str) -> str:
    elapsed_days = f"datediff({day}, {literal(_REFERENCE_MONDAY)})"
    return f"(5 * floor({elapsed_days} / 7) + least(pmod({elapsed_days}, 7), 5))"


@SqlFunction
def business_days(start: str, end: str) -> str:
    """Count weekdays in ``[start, end)``, ignoring holidays; 0 if ``end`` precedes ``start``."""
    return f"int(if({end} < {start}, 0, {_count_weekdays_before(end)} - {_count_weekdays_before(start)}))"


@SqlFunction
def prorate(days: str, part: str, whole: str) -> str:
    """Compute ``days * (part / whole)``, rounded half to even.

    The payroll rule requires dividing first, in double precision: 11 * (15 / 22) gives 7, not 8.
    """
    return f"rint(double({days}) * (double({part}) / greatest({whole}, 1)))"


@SqlFunction
def truncate_days(days: str) -> str:
    """Truncate to whole days, since partial days do not qualify for a voucher."""
    return f"try_cast({days} AS BIGINT)"


@SqlFunction
def clamp(value: str, low: str = "NULL", high: str = "NULL") -> str:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, a null value stays null."""
    return f"if(({value}) IS NULL, NULL, least(greatest({value}, {low}), {high}))"


@SqlFunction
def month_of(day: str) -> str:
    """Format a date as ``YYYY-MM``."""
    return f"left(string({day}), 7)"


@SqlFunction
def month_number(day: str) -> str:
    """Return a sequential month index that increases by one each calendar month."""
    return f"year({day}) * 12 + month({day}) - 1"


@SqlFunction
def hour_of(moment: str) -> str:
    """Truncate a wall-clock timestamp to the hour, regardless of the session time zone."""
    parts = ", ".join(f"{part}({moment})" for part in ("year", "month", "day", "hour"))
    return f"make_timestamp_ntz({parts}, 0, 0)"
