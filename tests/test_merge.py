"""Tests for merging staging tables into the star schema."""

from datetime import datetime

import pytest
from pyspark import TaskContext

from playmart import Warehouse
from playmart.operators import skew
from playmart.operators.constraints import MissingValueError
from playmart.plans import layout, loads, repairs, star
from playmart.plans.audit import set_aside_counts
from playmart.plans.derive import PLAY_VALUES
from playmart.plans.inserts import insert
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAGING_TABLES,
    STAR_TABLES,
    STG_EVENTS,
    STG_SONGS,
)
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import to_multiset
from tests.support.faults import unreadable
from tests.support.rows import (
    NOON,
    append,
    make_event,
    make_fact,
    make_df,
    make_song_record,
    ts,
)
from tests.support.sessions import configured


def stage_and_merge(warehouse, events=(), records=(), **options):
    append(warehouse, STG_EVENTS, events)
    append(warehouse, STG_SONGS, records)
    star.merge(warehouse, **options)


def snapshot_star_tables(warehouse):
    return {
        spec.name: to_multiset(warehouse.read(spec).drop("songplay_id"))
        for spec in STAR_TABLES
    }


def test_single_play_populates_all_star_tables(warehouse):
    stage_and_merge(
        warehouse,
        [make_event(ts=ts(milliseconds=796), location="Bay", useragent="Quill/4")],
        [make_song_record()],
    )
    assert to_multiset(warehouse.read(FACT_SONGPLAYS)) == {
        (0, NOON, 1, "free", "S1", "A1", "10", "Bay", "Quill/4"): 1
    }
    assert to_multiset(warehouse.read(DIM_SONGS)) == {
        ("S1", "Tide", "A1", 1999, 200): 1
    }
    assert to_multiset(warehouse.read(DIM_ARTISTS)) == {
        ("A1", "Reed", None, None, None): 1
    }
    assert to_multiset(warehouse.read(DIM_USERS)) == {(1, "Ann", "Oak", "F", "free"): 1}
    assert to_multiset(warehouse.read(DIM_TIME)) == {(NOON, 12, 3, 44, 11, 2024, 0): 1}


def test_duplicate_events_shared_titles_and_artist_variants_fan_out_facts(warehouse):
    records = [
        make_song_record(),
        make_song_record(artist_location="Bay"),
        make_song_record(song_id="S2", artist_id="A2"),
    ]
    stage_and_merge(
        warehouse,
        [
            make_event(),
            make_event(),
            make_event(song_title="tide"),
            make_event(song_title=None),
        ],
        records,
    )
    assert to_multiset(warehouse.read(FACT_SONGPLAYS), "song_id") == {
        ("S1",): 4,
        ("S2",): 2,
    }


def test_first_write_wins_for_songs_artists_and_plays(warehouse):
    stage_and_merge(warehouse, [make_event()], [make_song_record()])
    before = snapshot_star_tables(warehouse)
    stage_and_merge(
        warehouse,
        [make_event(sessionid=11)],
        [make_song_record(title="Tides", artist_name="Reeds")],
    )
    assert snapshot_star_tables(warehouse) == before


def test_late_arriving_song_backfills_facts_with_higher_ids(warehouse):
    stage_and_merge(
        warehouse, [make_event(), make_event(song_title="Late")], [make_song_record()]
    )
    stage_and_merge(
        warehouse,
        [make_event(song_title="Late")],
        [make_song_record(song_id="S2", title="Late")],
    )
    facts = warehouse.read(FACT_SONGPLAYS).orderBy("songplay_id").collect()
    assert [row.song_id for row in facts] == ["S1", "S2", "S2"]
    assert facts[0].songplay_id == 0 < facts[1].songplay_id < facts[2].songplay_id


@pytest.mark.parametrize(
    "load, expected",
    [
        (
            loads.USERS_LOAD,
            [
                (1, "Anna", "free"),
                (1, "Anna", "paid"),
                (2, "Ann", None),
                (3, "Ann", "free"),
            ],
        ),
        (loads.USER_LEVELS_LOAD, [(1, "Old", "paid"), (2, "Old", None)]),
        (
            loads.USERS_KEEP_NAMES_LOAD,
            [(1, "Old", "paid"), (2, "Old", None), (3, "Ann", "free")],
        ),
    ],
)
def test_user_load_strategies(warehouse, load, expected):
    append(
        warehouse,
        DIM_USERS,
        [
            {"user_id": user_id, "first_name": "Old", "level": "free"}
            for user_id in (1, 2, 9)
        ],
    )
    renamed_user_events = [
        make_event(first_name="Anna", level=level) for level in ("paid", "free")
    ]
    stage_and_merge(
        warehouse,
        [*renamed_user_events, make_event(userid=2, level=None), make_event(userid=3)],
        loads=[load],
    )
    assert to_multiset(
        warehouse.read(DIM_USERS), "user_id", "first_name", "level"
    ) == to_multiset([*expected, (9, "Old", "free")])


def test_incomplete_rows_are_quarantined_once_across_repeated_merges(spark, warehouse):
    events = [
        make_event(),
        make_event(userid=None),
        make_event(userid=2, sessionid=None),
        make_event(ts="soon"),
    ]
    stage_and_merge(
        warehouse,
        events,
        [make_song_record(), make_song_record(song_id=None, title="Lost")],
    )
    repairs.compact_events(warehouse)
    star.merge(warehouse)
    assert warehouse.read(FACT_SONGPLAYS).count() == 1
    assert to_multiset(set_aside_counts(spark, warehouse.location)) == to_multiset(
        [
            ("dim_songs", "song_id", 1),
            ("dim_time", "start_time", 1),
            *(("fact_songplays", name, 1) for name in FACT_SONGPLAYS.required),
        ]
    )


def test_strict_merge_keeps_tables_committed_before_failure(warehouse):
    with pytest.raises(
        MissingValueError, match="dim_time: the required column start_time"
    ):
        stage_and_merge(
            warehouse,
            [make_event(), make_event(ts=None)],
            [make_song_record()],
            strict=True,
        )
    assert [warehouse.read(spec).count() for spec in STAR_TABLES] == [1, 1, 1, 0, 0]
    star.merge(warehouse)
    assert [warehouse.read(spec).count() for spec in STAR_TABLES] == [1, 1, 1, 1, 1]


def test_rows_staged_during_merge_are_deferred_to_next_merge(warehouse):
    append(warehouse, STG_SONGS, [make_song_record()])
    for user_id, draft in enumerate(
        star.iter_drafts(warehouse, loads.get_star_loads())
    ):
        append(warehouse, STG_EVENTS, [make_event(userid=user_id)])
        draft.commit()
    assert (
        warehouse.read(FACT_SONGPLAYS).count() == warehouse.read(DIM_USERS).count() == 0
    )
    star.merge(warehouse)
    assert (
        warehouse.read(FACT_SONGPLAYS).count() == warehouse.read(DIM_USERS).count() == 5
    )


def test_repeated_merge_is_noop_after_layout_change(warehouse):
    stage_and_merge(warehouse, [make_event()], [make_song_record()])
    versions = [table.version for table in layout.apply_layout(warehouse)]
    star.merge(warehouse)
    assert [table.version for table in warehouse.tables(STAR_TABLES)] == versions


@pytest.mark.parametrize("keep_user_names", [False, True])
def test_incremental_merge_matches_full_merge(warehouse, keep_user_names):
    tables = make_edge_case_tables(seed=1)
    star_loads = loads.get_star_loads(keep_user_names)
    for spec in STAR_TABLES:
        append(warehouse, spec, tables[spec.name])
    for load_numbers in ({0}, {2}, {5, 7}):
        for spec in STAGING_TABLES:
            append(
                warehouse,
                spec,
                [row for row in tables[spec.name] if row["load_no"] in load_numbers],
            )
        # A clone copies the rows but not the merge checkpoints, so it merges all of staging.
        full_merge_warehouse = warehouse.clone()
        star.merge(warehouse, star_loads)
        star.merge(full_merge_warehouse, star_loads)
        assert snapshot_star_tables(warehouse) == snapshot_star_tables(
            full_merge_warehouse
        )


def test_batch_is_deduplicated_against_existing_facts_on_overlapping_days(
    warehouse, at_scale
):
    history = [
        make_fact(
            n, start_time=datetime(2024, 1 + n % 12, 1 + n % 28), user_agent=f"{n}"
        )
        for n in range(3000)
    ]
    append(warehouse, FACT_SONGPLAYS, history)
    duplicate_event, new_event = (
        make_event(ts=ts(datetime(2024, 1, 1), seconds=second)) for second in (0, 1)
    )
    stage_and_merge(warehouse, [duplicate_event, new_event], [make_song_record()])
    inserted_df = warehouse.read(FACT_SONGPLAYS).filter("songplay_id >= 3000")
    assert to_multiset(inserted_df, "start_time") == {
        (datetime(2024, 1, 1, 0, 0, 1),): 1
    }


def test_late_arriving_song_scans_only_batches_containing_its_title(
    warehouse, at_scale
):
    stage_and_merge(warehouse, [make_event(song_title="Other")], [make_song_record()])
    stage_and_merge(
        warehouse, [make_event(song_title="Late")], [make_song_record(song_id="S2")]
    )
    with unreadable(warehouse.table(STG_EVENTS).parts[0]):
        stage_and_merge(
            warehouse, records=[make_song_record(song_id="S3", title="Late")]
        )
    assert to_multiset(warehouse.read(FACT_SONGPLAYS), "song_id") == {("S3",): 1}


def test_single_scan_of_new_events_finds_hot_keys_and_days(
    warehouse, at_scale, monkeypatch
):
    scan_results = []
    original_count_keys = skew._count_keys

    def count_keys_spy(df, *args):
        result = original_count_keys(df, *args)
        scan_results.extend(
            [result] * any(STG_EVENTS.name in file for file in df.inputFiles())
        )
        return result

    monkeypatch.setattr(skew, "_count_keys", count_keys_spy)
    append(warehouse, FACT_SONGPLAYS, [make_fact(0)])
    other_events = [
        make_event(userid=user_id, song_title=f"{user_id}", ts=ts(days=user_id % 2))
        for user_id in range(2, 600)
    ]
    stage_and_merge(
        warehouse,
        [*[make_event()] * 300, make_event(userid=2), *other_events],
        [make_song_record()],
    )
    ((hot_keys, days),) = scan_results
    assert [len(hot.pieces) for hot in hot_keys] == [1, 1] and len(days) == 2
    assert to_multiset(warehouse.read(FACT_SONGPLAYS), "user_id") == to_multiset(
        [(1,), (2,)]
    )


def test_ids_start_at_zero_when_first_partition_is_empty(spark, warehouse):
    users_df = spark.range(0, 8, numPartitions=4).filter("id > 3").toDF("user_id")
    plays_df = users_df.selectExpr(
        "user_id", "localtimestamp() AS start_time", "'1' AS session_id"
    )
    ids = [
        row.songplay_id
        for row in insert(warehouse.table(FACT_SONGPLAYS), plays_df).read().collect()
    ]
    assert (min(ids), len(set(ids))) == (0, 4)


def test_task_retry_does_not_duplicate_rows_or_ids(spark, warehouse):
    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if (
                batch_index == 2
                and task_context.partitionId() == 1
                and task_context.attemptNumber() == 0
            ):
                raise RuntimeError("failure made up for the test")
            yield batch

    users_df = spark.range(0, 90_000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    plays_df = users_df.selectExpr(
        "id AS user_id", "localtimestamp() AS start_time", "'1' AS session_id"
    )
    facts_df = insert(warehouse.table(FACT_SONGPLAYS), plays_df).commit().read()
    counts = facts_df.selectExpr(
        "count(*)", "count(DISTINCT user_id)", "count(DISTINCT songplay_id)"
    ).first()
    assert counts == (90_000, 90_000, 90_000)


def test_id_overflow_raises_with_ansi_mode_disabled(spark):
    scratch_warehouse = Warehouse.scratch(spark).create_all()
    append(scratch_warehouse, FACT_SONGPLAYS, [make_fact(2**63 - 2)])
    plays_df = make_df(
        spark, FACT_SONGPLAYS.schema, [make_fact(0), make_fact(0)]
    ).select(PLAY_VALUES)
    with configured(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        OverflowError
    ):
        insert(scratch_warehouse.table(FACT_SONGPLAYS), plays_df)
