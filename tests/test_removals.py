"""Tests for load retraction, archiving, user erasure and small-file compaction, including crash recovery."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart import Warehouse
from playmart.operators import marks
from playmart.plans import archiving, erasure, retraction, small_files, star
from playmart.quality.constraints import check_fact_references
from playmart.schemas import (
    DIM_SONGS,
    DIM_USERS,
    FACT_SONGPLAYS,
    LOG_LINES,
    STAGING_ARCHIVE_TABLES,
    STAR_TABLES,
    STG_EVENTS,
    STG_SONGS,
    WAREHOUSE_TABLES,
)
from playmart.settings import SettingsError
from tests.support.compare import to_multiset
from tests.support.faults import crash_after_commit_to
from tests.support.rows import (
    NOON,
    append,
    make_event,
    make_fact,
    make_log_line,
    make_song_record,
    ts,
    write_tables,
)
from tests.support.sessions import measure_shuffle_bytes


def snapshot_tables(warehouse, specs=WAREHOUSE_TABLES):
    return {spec.name: to_multiset(warehouse.read(spec)) for spec in specs}


def test_retraction_keeps_rows_shared_with_other_loads_or_referenced_by_facts(
    spark, warehouse
):
    bad_events = [
        make_event(),
        make_event(userid=2, ts=ts(seconds=1)),
        make_event(userid=3, level="paid", song_title=None),
    ]
    append(
        warehouse,
        STG_EVENTS,
        [
            *bad_events,
            make_event(load_no=2),
            make_event(userid=3, ts=ts(seconds=2), load_no=2),
        ],
    )
    append(
        warehouse,
        STG_SONGS,
        [
            make_song_record(),
            make_song_record(song_id="S2", title="Unplayed", artist_id="A2"),
        ],
    )
    star.merge(warehouse)
    facts_df = warehouse.read(FACT_SONGPLAYS)
    crashed_warehouse = warehouse.clone()

    outcomes = {
        outcome.table.spec.name: outcome for outcome in retraction.retract(1, warehouse)
    }
    assert {
        name: (o.table.read().count(), o.kept_shared, o.kept_in_use)
        for name, o in outcomes.items()
    } == {
        "fact_songplays": (3, 2, 0),
        "dim_songs": (1, 0, 1),
        "dim_artists": (1, 0, 1),
        "dim_users": (2, 1, 0),
        "dim_time": (2, 1, 0),
        "stg_events": (2, 0, 0),
        "stg_songs": (0, 0, 0),
    }
    assert to_multiset(warehouse.read(FACT_SONGPLAYS)) == to_multiset(
        facts_df.filter("user_id != 2")
    )

    with crash_after_commit_to(DIM_USERS):
        retraction.retract_load(crashed_warehouse, 1)
    assert check_fact_references(spark, crashed_warehouse.location).isEmpty()
    resumed_versions, rerun_versions = (
        [table.version for table in retraction.retract_load(crashed_warehouse, 1)]
        for _ in range(2)
    )
    assert resumed_versions == rerun_versions and snapshot_tables(
        crashed_warehouse
    ) == snapshot_tables(warehouse)


def test_plays_pending_a_song_match_are_not_archived(warehouse):
    titles = ["Tide", "Tide", "Unknown", "Shared", None]
    append(
        warehouse,
        STG_EVENTS,
        [
            *(make_event(song_title=title) for title in titles),
            make_event(song_title="Odd", ts="soon"),
        ],
    )
    append(
        warehouse,
        STG_SONGS,
        [make_song_record(), make_song_record(song_id="S2", title="Shared")],
    )
    star.merge(warehouse)
    append(warehouse, STG_SONGS, [make_song_record(song_id="S3", title="Shared")])
    append(warehouse, STG_EVENTS, [make_event(song_title=None, level="paid")])
    events_df, songs_df = (
        table.read() for table in archiving.archive_settled(warehouse)
    )
    assert to_multiset(events_df, "song_title", "level") == to_multiset(
        [("Unknown", "free"), ("Shared", "free"), (None, "paid")]
    )
    assert to_multiset(songs_df, "song_id") == {("S3",): 1}


def test_archiving_after_crash_moves_rows_exactly_once_and_preserves_merge_results(
    spark, awkward
):
    archived, unarchived = (Warehouse(spark, awkward).clone() for _ in range(2))
    with crash_after_commit_to(STAGING_ARCHIVE_TABLES[STG_EVENTS]):
        archiving.archive_settled(archived)
    for _ in range(2):
        archiving.archive_settled(archived)
    for staging_spec, archive_spec in STAGING_ARCHIVE_TABLES.items():
        archived_rows = to_multiset(archived.read(archive_spec))
        assert archived_rows and archived_rows + to_multiset(
            archived.read(staging_spec)
        ) == to_multiset(unarchived.read(staging_spec))
    for clone in (archived, unarchived):
        star.merge(clone)
    for spec in set(STAR_TABLES) - {DIM_USERS}:
        assert to_multiset(archived.read(spec).drop("songplay_id")) == to_multiset(
            unarchived.read(spec).drop("songplay_id")
        )


def test_match_archived_yields_same_facts_as_unarchived_warehouse(warehouse, at_scale):
    append(
        warehouse,
        STG_EVENTS,
        [
            make_event(),
            make_event(userid=2),
            make_event(userid=None),
            make_event(song_title="Other"),
        ],
    )
    append(
        warehouse,
        STG_SONGS,
        [make_song_record(), make_song_record(song_id="S9", title="Other")],
    )
    star.merge(warehouse)
    unarchived = warehouse.clone()
    assert archiving.archive_settled(warehouse)[0].read().isEmpty()

    for late_song, expected_count in (
        (make_song_record(song_id="S2"), 5),
        (make_song_record(song_id="S3", artist_id="A2"), 7),
    ):
        for target in (warehouse, unarchived):
            append(target, STG_SONGS, [late_song])
            star.merge(target)
        assert warehouse.read(FACT_SONGPLAYS).count() == expected_count - 2
        fact_table = archiving.match_archived(warehouse)
        assert len(to_multiset(fact_table.read(), "songplay_id")) == expected_count
        assert to_multiset(fact_table.read().drop("songplay_id")) == to_multiset(
            unarchived.read(FACT_SONGPLAYS).drop("songplay_id")
        )
        assert archiving.match_archived(warehouse).version == fact_table.version


def make_wide_events(count):
    """Return one play event for each of `count` users, with a random 4,000-character user agent that resists compression."""
    return [
        make_event(userid=n, useragent=random.Random(n).randbytes(2000).hex())
        for n in range(count)
    ]


def test_archiving_shuffles_only_keys_of_staged_rows(spark, warehouse, at_scale):
    events = make_wide_events(600)
    append(warehouse, STG_EVENTS, events[:400])
    append(warehouse, STG_SONGS, [make_song_record()])
    star.merge(warehouse)
    append(warehouse, STG_EVENTS, events[400:])
    assert measure_shuffle_bytes(
        spark, lambda: archiving.archive_settled(warehouse)
    ) < 1000 * len(events)
    assert to_multiset(warehouse.read(STG_EVENTS), "userid") == to_multiset(
        (n,) for n in range(400, 600)
    )


def test_match_archived_shuffles_only_keys_of_plays_with_existing_facts(
    spark, warehouse, at_scale
):
    events = [*make_wide_events(600), make_event(song_title="Other", useragent="Radio")]
    append(warehouse, STG_EVENTS, events)
    append(
        warehouse,
        STG_SONGS,
        [make_song_record(), make_song_record(song_id="S2", title="Other")],
    )
    star.merge(warehouse)
    archiving.archive_settled(warehouse)
    append(warehouse, DIM_SONGS, [make_song_record(song_id="S3", title="Other")])
    before = warehouse.table(FACT_SONGPLAYS)
    assert measure_shuffle_bytes(
        spark, lambda: archiving.match_archived(warehouse)
    ) < 1000 * len(events)
    assert to_multiset(
        warehouse.table(FACT_SONGPLAYS).since(before).read(), "song_id", "user_agent"
    ) == {("S3", "Radio"): 1}


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_flag_by_position_flags_only_selected_rows_across_files(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(marks, "_MOST_BROADCAST_STRETCHES", most_broadcast)
    spark.range(0, 30_000, numPartitions=3).write.parquet(str(tmp_path / "rows"))
    df = marks.with_row_position(spark.read.parquet(str(tmp_path / "rows")))
    selected_df = df.filter("id % 7 = 0 AND id < 15000").union(df.filter("id < 200"))
    expected = [(n, n < 200 or (n % 7 == 0 and n < 15_000)) for n in range(30_000)]
    assert to_multiset(
        marks.flag_by_position(df, selected_df, "is_chosen")
    ) == to_multiset(expected)


def test_erased_user_is_absent_from_all_files_of_new_warehouse(spark, tmp_path):
    # The log lines are synthetic, and two are intentionally malformed.
    erased_lines = [
        make_log_line(userId="007", page="Secret"),
        make_log_line(userId=7, status="x", page="Secret"),
    ]
    retained_lines = [
        make_log_line(userId=8),
        make_log_line(userId=7)[:-1],
        make_log_line(userId="", userid=7),
        "",
    ]
    location = write_tables(
        tmp_path / "old",
        log_lines=[
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate([*erased_lines, *retained_lines])
        ],
        stg_events=[
            make_event(userid=7, page="CloseAccount", last_name="Secret"),
            make_event(userid=None, page="CloseAccount"),
        ],
        dim_users=[{"user_id": 7, "last_name": "Secret"}, {"user_id": 8}],
        fact_songplays=[
            make_fact(5, user_id=7, location="Secret"),
            make_fact(2, user_id=8),
        ],
        dim_songs=[make_song_record()],
    )
    source = Warehouse(spark, location)
    target = Warehouse(spark, str(tmp_path / "new"))
    with crash_after_commit_to(DIM_USERS):
        erasure.erase_closed_accounts(source, target.location)
    assert {
        table.version
        for table in erasure.erase_closed_accounts(source, target.location)
    } == {1}

    assert to_multiset(target.read(LOG_LINES), "line_no", "line") == to_multiset(
        enumerate(retained_lines, 2)
    )
    assert [
        target.read(spec).count()
        for spec in (STG_EVENTS, DIM_USERS, FACT_SONGPLAYS, DIM_SONGS)
    ] == [1, 1, 1, 1]
    assert target.table(FACT_SONGPLAYS).notes["next_id"] == 6
    assert not any(
        "Secret" in str(pq.read_table(file).to_pylist())
        for file in tmp_path.glob("new/**/*.parquet")
    )
    with pytest.raises(SettingsError, match="new location"):
        erasure.erase_closed_accounts(source, source.location)


def test_small_file_compaction_preserves_large_files_and_incremental_merges(warehouse):
    append(
        warehouse,
        STG_EVENTS,
        [make_event(ts=ts(NOON + timedelta(seconds=n))) for n in range(9000)],
    )
    (large_file,) = small_files.get_data_file_sizes(warehouse.table(STG_EVENTS))
    for _ in range(3):
        append(warehouse, STG_EVENTS, [make_event(userid=None)])
    star.merge(warehouse)
    before = snapshot_tables(warehouse, [STG_EVENTS])
    merged_tables = warehouse.tables(STAR_TABLES)

    (table,) = small_files.combine_files(
        warehouse, "stg_events", Path(large_file.removeprefix("file:")).stat().st_size
    )
    assert (
        len(files := small_files.get_data_file_sizes(table)) == 2
        and large_file in files
    )
    assert snapshot_tables(warehouse, [STG_EVENTS]) == before
    star.merge(warehouse)
    assert [table.version for table in warehouse.tables(STAR_TABLES)] == [
        table.version for table in merged_tables
    ]
    append(warehouse, STG_EVENTS, [make_event(userid=2)])
    star.merge(warehouse)
    assert to_multiset(warehouse.read(DIM_USERS), "user_id") == to_multiset(
        [(1,), (2,)]
    )
