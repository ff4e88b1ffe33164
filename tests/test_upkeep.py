"""Tests for data repairs, table layout, exports and aggregate tables."""

from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from playmart import Warehouse
from playmart.plans import aggregates, derive, exports, layout, repairs, star
from playmart.quality.constraints import check_fact_references
from playmart.reports.estimates import roll_up_active_users
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAR_TABLES,
    STG_EVENTS,
    STG_SONGS,
)
from playmart.sources.updates import with_file_path
from tests.support.compare import to_multiset
from tests.support.rows import NOON, append, make_event, make_fact, make_song_record, ts


@pytest.mark.parametrize(
    "repair, spec",
    [
        (repairs.compact_events, STG_EVENTS),
        (repairs.dedupe_plays, FACT_SONGPLAYS),
        (repairs.correct_songs, DIM_SONGS),
        (repairs.add_missing_members, DIM_USERS),
    ],
)
def test_repair_is_idempotent(spark, awkward, repair, spec):
    clone = Warehouse(spark, awkward).clone()
    original_rows = to_multiset(clone.read(spec))
    repair(clone)
    repaired_rows = to_multiset(clone.read(spec))
    repair(clone)
    assert original_rows != repaired_rows == to_multiset(clone.read(spec))


def test_deleted_fact_ids_are_not_reused(warehouse):
    append(warehouse, FACT_SONGPLAYS, [make_fact(4), make_fact(9)])
    repairs.dedupe_plays(warehouse)
    append(warehouse, STG_EVENTS, [make_event(userid=2)])
    append(warehouse, STG_SONGS, [make_song_record()])
    star.merge(warehouse)
    assert warehouse.read(FACT_SONGPLAYS).filter("user_id = 2").first().songplay_id > 9


def test_missing_user_is_backfilled_with_level_of_latest_play(spark, warehouse):
    append(
        warehouse,
        FACT_SONGPLAYS,
        [make_fact(0, level="paid"), make_fact(1, start_time=NOON + timedelta(1))],
    )
    repairs.add_missing_members(warehouse)
    assert to_multiset(warehouse.read(DIM_USERS)) == {(1, None, None, None, "free"): 1}
    assert (
        check_fact_references(spark, warehouse.location)
        .filter("user_missing OR time_missing")
        .isEmpty()
    )


def test_rebuild_days_preserves_facts_and_ids_outside_date_range(spark, awkward):
    clone = Warehouse(spark, awkward).clone()
    date_range = (date(2024, 10, 15), date(2024, 10, 21))
    in_range = col("start_time").cast("date").between(*date_range)
    original_df = clone.read(FACT_SONGPLAYS)
    first_run_df, second_run_df = (
        repairs.rebuild_days(clone, *date_range).read() for _ in range(2)
    )
    assert to_multiset(second_run_df.filter(~in_range)) == to_multiset(
        original_df.filter(~in_range)
    )
    assert to_multiset(second_run_df.drop("songplay_id")) == to_multiset(
        first_run_df.drop("songplay_id")
    )
    new_ids = to_multiset(first_run_df.filter(in_range), "songplay_id")
    assert min(new_ids) > max(to_multiset(original_df, "songplay_id")) and set(
        new_ids.values()
    ) == {1}
    with pytest.raises(ValueError):
        repairs.rebuild_days(clone, *reversed(date_range))


def test_apply_layout_preserves_rows_and_partitions_by_key(spark, sample):
    original = Warehouse(spark, sample)
    clone = original.clone()
    layout.apply_layout(clone)
    for spec in STAR_TABLES:
        assert to_multiset(clone.read(spec)) == to_multiset(original.read(spec))

    bucket_id = regexp_extract("file", "_([0-9]+)[.]c000", 1)
    songs_df, artists_df = (
        with_file_path(clone.read(spec)).select("artist_id", bucket_id)
        for spec in (DIM_SONGS, DIM_ARTISTS)
    )
    artist_buckets = set(to_multiset(songs_df.union(artists_df)))
    assert (
        len(dict(artist_buckets)) == len(artist_buckets)
        and len(set(dict(artist_buckets).values())) > 1
    )

    for spec in (DIM_TIME, FACT_SONGPLAYS):
        key = layout.LAYOUT_KEYS[spec]
        by_file = with_file_path(clone.read(spec)).groupBy("file")
        file_stats = sorted(
            by_file.agg(F.min(key), F.max(key), count("*")).drop("file").collect()
        )
        assert len(file_stats) > 1 and all(
            previous[1] < current[0] for previous, current in pairwise(file_stats)
        )
        assert max(stats[2] for stats in file_stats) < 1.5 * min(
            stats[2] for stats in file_stats
        )


def test_song_artist_join_avoids_shuffle_after_incremental_loads(
    spark, warehouse, at_scale
):
    for artists in (range(20), range(10, 40)):
        append(
            warehouse,
            STG_SONGS,
            [
                make_song_record(song_id=f"S{artist}", artist_id=f"A{artist}")
                for artist in artists
            ],
        )
        star.merge(warehouse)
        if not artists[0]:
            layout.apply_layout(warehouse)
    songs, artists = warehouse.tables([DIM_SONGS, DIM_ARTISTS])
    for joined_df in (
        layout.join_songs_with_artists(songs, artists),
        derive.playable_songs(songs.read(), artists.read()),
    ):
        assert to_multiset(joined_df, "song_id", "artist_id") == to_multiset(
            (f"S{artist}", f"A{artist}") for artist in range(40)
        )
        assert (
            "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )


def test_export_replaces_previous_month_partitions(warehouse):
    append(warehouse, FACT_SONGPLAYS, [make_fact(0, start_time=datetime(2024, 1, 31))])
    exports.write_wide_plays(warehouse)
    append(
        warehouse.reset(),
        FACT_SONGPLAYS,
        [make_fact(month, start_time=datetime(2024, month, 5)) for month in (2, 3)],
    )
    exports.write_wide_plays(warehouse)
    partition_dirs = {
        file.split("/")[-2] for file in warehouse.read(exports.WIDE_PLAYS).inputFiles()
    }
    assert partition_dirs == {"play_month=2024-02-01", "play_month=2024-03-01"}


def test_refresh_daily_song_plays_handles_new_late_and_deleted_facts(warehouse):
    today = NOON.date()
    tomorrow = NOON.date() + timedelta(1)
    append(warehouse, FACT_SONGPLAYS, [make_fact(0), make_fact(1)])
    initial_table = aggregates.refresh_daily_song_plays(warehouse)
    append(warehouse, FACT_SONGPLAYS, [make_fact(2, start_time=NOON + timedelta(1))])
    assert aggregates.refresh_daily_song_plays(warehouse).extends(initial_table)

    append(warehouse, FACT_SONGPLAYS, [make_fact(3, user_id=2, level="paid")])
    after_late_fact = aggregates.refresh_daily_song_plays(warehouse)
    assert to_multiset(after_late_fact.read()) == to_multiset(
        [(today, "S1", 3, 1, 2), (tomorrow, "S1", 1, 0, 1)]
    )
    assert (
        aggregates.refresh_daily_song_plays(warehouse).version
        == after_late_fact.version
    )

    repairs.dedupe_plays(warehouse)
    after_dedupe = aggregates.refresh_daily_song_plays(warehouse)
    assert to_multiset(after_dedupe.read()) == to_multiset(
        [(today, "S1", 2, 1, 2), (tomorrow, "S1", 1, 0, 1)]
    )


def test_daily_sketches_count_returning_user_once(warehouse):
    def refresh_monthly_counts():
        rollup_df = roll_up_active_users(
            aggregates.refresh_daily_users(warehouse).read()
        )
        return to_multiset(
            rollup_df.filter("grain = 'month'"), "requests", "users_estimate"
        )

    append(warehouse, STG_EVENTS, [make_event(), make_event(userid=2)])
    assert refresh_monthly_counts() == {(2, 2): 1}
    append(
        warehouse,
        STG_EVENTS,
        [make_event(load_no=2), make_event(userid=3, ts=ts(days=1))],
    )
    assert refresh_monthly_counts() == refresh_monthly_counts() == {(4, 3): 1}
    repairs.compact_events(warehouse)
    assert refresh_monthly_counts() == {(3, 3): 1}


def test_only_changed_songs_are_marked_as_corrected(warehouse):
    existing_records = [
        make_song_record(song_id=song_id)
        for song_id in ("same", "new year", "fewer", "unstaged")
    ]
    append(
        warehouse,
        DIM_SONGS,
        [*existing_records, make_song_record(song_id="fewer", year=None)],
    )
    latest_records = [
        make_song_record(song_id="same", load_no=3),
        make_song_record(song_id="new year", year=2000, load_no=2),
    ]
    append(
        warehouse,
        STG_SONGS,
        [
            *existing_records[:3],
            make_song_record(song_id="same", year=1),
            *latest_records,
            make_song_record(song_id="unknown"),
        ],
    )
    for _ in range(2):
        assert to_multiset(
            repairs.correct_songs(warehouse).read("corrected_in"),
            "song_id",
            "year",
            "corrected_in",
        ) == to_multiset(
            [
                ("same", 1999, None),
                ("new year", 2000, 2),
                ("fewer", 1999, 1),
                ("unstaged", 1999, None),
            ]
        )
