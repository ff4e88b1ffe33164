"""Tests for event timestamps and derived calendar columns."""

from datetime import date, datetime

import pytest

from playmart.functions.calendar import covering_ranges
from playmart.functions.epoch import (
    date_pushdown_filter,
    timestamp_to_millis,
    millis_to_timestamp,
)
from playmart.plans import derive
from tests.support.compare import to_multiset
from tests.support.rows import make_df, ts


def test_event_times_truncate_to_seconds_toward_zero(spark):
    times_df = derive.event_times(
        make_df(spark, "ts string", [("1541121934796",), ("-1500",), ("-1",)])
    )
    assert [row.start_time for row in times_df.collect()] == [
        datetime(2018, 11, 2, 1, 25, 34),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1),
    ]


def test_invalid_epoch_strings_parse_to_null(spark):
    invalid_values = [None, "", "-", "1 ", "1\n", "+1", "1.0", "12345678901234", "١"]
    assert to_multiset(
        derive.event_times(make_df(spark, "ts string", zip(invalid_values)))
    ) == {(None,): len(invalid_values)}


def test_epoch_millis_round_trip_through_timestamp(spark):
    input_df = make_df(
        spark,
        "millis bigint",
        [(-9999999999999,), (-1,), (int(ts(datetime(2025, 3, 9, 2, 30))) + 7,)],
    )
    assert to_multiset(
        input_df.select(millis_to_timestamp(input_df.millis).alias("moment")).select(
            timestamp_to_millis("moment")
        )
    ) == to_multiset(input_df)


def test_weeks_are_iso_and_weekdays_start_on_sunday(spark):
    timestamps = [datetime(2024, 12, 30), datetime(2025, 3, 9, 2, 30)]
    calendar_df = derive.with_calendar_columns(
        derive.event_times(make_df(spark, "ts string", zip(map(ts, timestamps))))
    )
    assert to_multiset(calendar_df.drop("start_time")) == to_multiset(
        [(0, 30, 1, 12, 2024, 1), (2, 9, 10, 3, 2025, 0)]
    )


@pytest.mark.parametrize(
    "day", [datetime(1969, 12, 31), datetime(2001, 9, 9), datetime(2024, 10, 15)]
)
def test_date_pushdown_filter_includes_first_and_last_millisecond_of_day(spark, day):
    events_df = make_df(
        spark, "ts string", [(ts(day),), (ts(day, days=1, milliseconds=-1),)]
    )
    assert events_df.filter(date_pushdown_filter(day.date(), day.date())).count() == 2


def test_covering_ranges_split_at_largest_gaps():
    days = [date(2024, 1, day) for day in (20, 1, 2, 4, 30)]
    assert [(start.day, end.day) for start, end in covering_ranges(days, 3)] == [
        (1, 4),
        (20, 20),
        (30, 30),
    ]
    assert covering_ranges([], 3) == []
