"""Calendar period and date range helpers for dates and TIMESTAMP_NTZ columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc

# Start and end dates, both inclusive.
DayRange = tuple[date, date]


def day_of(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def week_of(col_name: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return trunc(day_of(col_name), "week")


def month_of(col_name: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(day_of(col_name), "month")


def in_date_ranges(day: Column, ranges: Sequence[DayRange]) -> Column:
    """Check whether a date falls within any of the ranges."""
    return reduce(
        operator.or_, (day.between(start, end) for start, end in ranges), lit(False)
    )


def covering_ranges(days: Iterable[date], max_ranges: int = 16) -> list[DayRange]:
    """Return up to `max_ranges` date ranges that cover all `days` with as few extra days as possible."""
    days = sorted(days)
    if not days:
        return []
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if (next_day - prev_day).days > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    starts = [days[0], *(next_day for _, next_day in largest_gaps)]
    ends = [*(prev_day for prev_day, _ in largest_gaps), days[-1]]
    return list(zip(starts, ends))
