"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest

from playmart import Settings, Warehouse
from playmart.cli import QUERIES
from playmart.plans import repairs, small_files
from playmart.schemas import (
    DIM_SONGS,
    DIM_TIME,
    FACT_SONGPLAYS,
    FEED_REJECTS,
    STAGING_TABLES,
    STAR_TABLES,
    STG_EVENTS,
    STG_SONGS,
    WAREHOUSE_TABLES,
)
from playmart.streaming import activity, sql
from playmart.streaming.batches import StreamSource
from playmart.streaming.jobs import start_stream
from playmart.streaming.tables import (
    CURRENT_USERS,
    BUFFERED_PLAYS,
    BUFFERED_SONGS,
    HOURLY_ACTIVITY,
    LATE_MATCHES,
    LISTENING_SESSIONS,
)
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.faults import crash_after_commit_to, unreadable
from tests.support.rows import (
    append,
    make_event,
    make_log_line,
    make_song_record,
    make_song_line,
    ts,
    write_lines,
    write_rows,
)


@pytest.fixture(scope="module")
def partitioned(spark, awkward, tmp_path_factory):
    """Return the path to a copy of the edge-case tables with staging partitioned by `load_no`."""
    warehouse_dir = tmp_path_factory.mktemp("partitioned")
    for spec in WAREHOUSE_TABLES:
        writer = (
            Warehouse(spark, awkward)
            .read(spec)
            .write.partitionBy(["load_no"] * (spec in STAGING_TABLES))
        )
        writer.parquet(f"{warehouse_dir}/{spec.name}.parquet")
    return str(warehouse_dir)


@pytest.mark.parametrize(
    "name, target, statement",
    [
        ("catalog", DIM_SONGS, sql.STREAM_SONG_DIMENSION),
        ("time", DIM_TIME, sql.STREAM_TIME_DIMENSION),
        ("plays", FACT_SONGPLAYS, sql.STREAM_SONGPLAYS),
        ("late_matches", LATE_MATCHES, sql.STREAM_LATE_SONG_MATCHES),
        ("current_users", CURRENT_USERS, sql.STREAM_CURRENT_USERS),
        ("hourly_activity", HOURLY_ACTIVITY, sql.STREAM_HOURLY_ACTIVITY),
        ("listening_sessions", LISTENING_SESSIONS, sql.STREAM_LISTENING_SESSIONS),
    ],
    ids=[
        "catalog",
        "time",
        "plays",
        "late_matches",
        "current_users",
        "hourly_activity",
        "listening_sessions",
    ],
)
def test_stream_matches_sql_despite_late_data_restarts_and_crash(
    spark, awkward, name, target, statement
):
    tables = make_edge_case_tables()
    clone = Warehouse(spark, awkward).clone(STAR_TABLES).create_all()
    random.Random(0).shuffle(tables["stg_events"])
    initial_table = clone.create(target)
    # Song records arrive in load order, but micro-batch boundaries fall in the middle of loads.
    song_records = sorted(tables["stg_songs"], key=lambda row: row["load_no"])
    for batch_index, song_batch in enumerate(
        [song_records[:9], song_records[9:55], song_records[50:]]
    ):
        append(clone, STG_EVENTS, tables["stg_events"][batch_index::3])
        append(clone, STG_SONGS, song_batch)
        if batch_index == 1:
            with crash_after_commit_to(target):
                start_stream(spark, Settings(clone.location), name).awaitTermination()
        start_stream(spark, Settings(clone.location), name).awaitTermination()
    final_table = clone.table(target)
    assert_matches_sql(
        (
            final_table.read("added_in")
            if target is DIM_SONGS
            else final_table.since(initial_table).read()
        ),
        awkward,
        statement,
    )


def test_load_split_across_batches_inserts_each_song_variant_once(
    spark, warehouse, settings
):
    for records in (
        [make_song_record()],
        [
            make_song_record(),
            make_song_record(year=2000),
            make_song_record(year=2001, load_no=2),
        ],
    ):
        append(warehouse, STG_SONGS, records)
        start_stream(spark, settings, "catalog").awaitTermination()
    assert to_multiset(
        warehouse.table(DIM_SONGS).read("added_in"), "year", "added_in"
    ) == to_multiset([(1999, 1), (2000, 1)])


def test_late_play_merges_sessions_across_batches(spark, warehouse, tmp_path):
    for minutes in (0, 60, 30, 91):
        write_rows(
            tmp_path / f"events/{minutes}.parquet",
            STG_EVENTS,
            [make_event(ts=ts(minutes=minutes))],
        )
    events = StreamSource.of_files(
        spark, str(tmp_path / "events"), STG_EVENTS, files_per_batch=1
    )
    query = activity.follow_listening_sessions(warehouse, events)
    query.awaitTermination()
    assert query.lastProgress.batchId == 3
    assert to_multiset(warehouse.read(LISTENING_SESSIONS), "plays") == to_multiset(
        [(3,), (1,)]
    )


def test_stream_does_not_reprocess_rows_after_staging_compaction(
    spark, warehouse, settings
):
    append(warehouse, STG_EVENTS, [make_event(), make_event()])
    query = start_stream(spark, settings, "hourly_activity", every="100 milliseconds")
    query.processAllAvailable()
    repairs.compact_events(warehouse)
    append(warehouse, STG_EVENTS, [make_event(userid=2)])
    query.processAllAvailable()
    query.stop()
    assert to_multiset(warehouse.read(HOURLY_ACTIVITY), "requests", "active_users") == {
        (3, 2): 1
    }


def test_new_stream_starts_from_current_staging_snapshot(spark, warehouse, settings):
    append(warehouse, STG_EVENTS, [make_event(), make_event()])
    repairs.compact_events(warehouse)
    start_stream(spark, settings, "hourly_activity").awaitTermination()
    assert to_multiset(warehouse.read(HOURLY_ACTIVITY), "requests") == {(1,): 1}


@pytest.mark.parametrize(
    "crash_at", [FEED_REJECTS, STG_EVENTS, DIM_SONGS], ids=lambda spec: spec.name
)
def test_feed_files_are_loaded_exactly_once_despite_crash(
    spark, warehouse, settings, tmp_path, crash_at
):
    # The truncated line is synthetic test data.
    write_lines(
        tmp_path / "log/load_no=1/a.json",
        make_log_line(),
        make_log_line(song="Late"),
        "cut o",
    )
    write_lines(tmp_path / "songs/load_no=1/a.json", make_song_line())
    write_lines(tmp_path / "log/load_no=2/a.json", make_log_line())
    write_lines(
        tmp_path / "songs/load_no=2/a.json", make_song_line(song_id="S2", title="Late")
    )
    with crash_after_commit_to(crash_at):
        start_stream(spark, settings, "load").awaitTermination()
    write_lines(tmp_path / "log/unnumbered.json", make_log_line(userId=2))
    for _ in range(2):
        start_stream(spark, settings, "load").awaitTermination()
    assert to_multiset(warehouse.read(STG_EVENTS), "load_no") == {
        (1,): 2,
        (2,): 1,
        (3,): 1,
    }
    assert to_multiset(warehouse.read(FEED_REJECTS), "file_path", "line_no") == {
        ("load_no=1/a.json", 3): 1
    }
    assert to_multiset(
        warehouse.read(FACT_SONGPLAYS), "user_id", "song_id"
    ) == to_multiset([(1, "S1"), (1, "S2"), (2, "S1")])


def test_feed_stream_reprocesses_files_after_reset(
    spark, warehouse, settings, tmp_path
):
    write_lines(tmp_path / "log/a.json", make_log_line())
    for _ in range(2):
        warehouse.reset()
        start_stream(spark, settings, "stage").awaitTermination()
        assert warehouse.read(STG_EVENTS).count() == 1


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_streams_support_staging_partitioned_by_load(spark, awkward, partitioned, name):
    assert_matches_sql(
        QUERIES[name](spark, partitioned), awkward, getattr(sql, name.upper())
    )


@pytest.mark.parametrize(
    "spec", [CURRENT_USERS, LISTENING_SESSIONS], ids=lambda spec: spec.name
)
def test_micro_batch_does_not_read_or_rewrite_existing_files(
    spark, warehouse, settings, spec
):
    append(warehouse, STG_EVENTS, [make_event(userid=user_id) for user_id in range(50)])
    start_stream(spark, settings, spec.name).awaitTermination()
    initial_table = warehouse.table(spec)
    append(warehouse, STG_EVENTS, [make_event(ts=ts(minutes=5), level="paid")])
    with unreadable(*initial_table.parts):
        start_stream(spark, settings, spec.name).awaitTermination()
    updated_table = warehouse.table(spec)
    assert (
        updated_table.extends(initial_table)
        and updated_table.since(initial_table).read().count() == 1
    )
    rows = to_multiset(updated_table.read())
    assert len(rows) == 50 and len(rows - to_multiset(initial_table.read())) == 1

    (compacted_table,) = small_files.combine_files(warehouse, spec.name)
    assert (
        len(small_files.get_data_file_sizes(compacted_table)) == 1
        and to_multiset(compacted_table.read()) == rows
    )


def test_late_song_reads_only_buffered_plays_with_matching_title(
    spark, warehouse, settings, at_scale
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    for title in ("Other", "Tide"):
        append(warehouse, STG_EVENTS, [make_event(song_title=title)])
        append(
            warehouse,
            STG_SONGS,
            [make_song_record(song_id="S0", title="Unplayed")] * (title == "Tide"),
        )
        start_stream(spark, settings, "late_matches").awaitTermination()
    (unrelated_plays, _), (unrelated_songs,) = (
        warehouse.table(spec).parts for spec in (BUFFERED_PLAYS, BUFFERED_SONGS)
    )

    append(warehouse, STG_SONGS, [make_song_record(load_no=3)])
    append(warehouse, STG_EVENTS, [make_event(userid=2, load_no=3)])
    with unreadable(unrelated_plays, unrelated_songs):
        start_stream(spark, settings, "late_matches").awaitTermination()
    assert to_multiset(
        warehouse.read(LATE_MATCHES), "user_id", "loads_waited"
    ) == to_multiset([(1, 2), (2, 0)])
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_hidden_feed_files_are_ingested_exactly_once(
    spark, warehouse, settings, tmp_path
):
    for name in ("_late.json", "a.json", "_retry/b.json"):
        write_lines(tmp_path / "log" / name, make_log_line())
        start_stream(spark, settings, "stage").awaitTermination()
    staged_df = warehouse.table(STG_EVENTS).read("file_path")
    assert to_multiset(staged_df, "file_path") == to_multiset(
        [("_late.json",), ("a.json",), ("_retry/b.json",)]
    )
