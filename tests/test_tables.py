"""Tests for atomic table commits and warehouse create, drop and clone operations."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from playmart import Warehouse
from playmart.operators.parallel import run_concurrently
from playmart.plans.audit import unused_paths
from playmart.schemas import DIM_SONGS, FACT_SONGPLAYS, WAREHOUSE_TABLES
from playmart.sources import updates
from playmart.sources.storage import materialize, scratch_scope
from playmart.sources.table import ConcurrentChangeError, MissingTableError
from playmart.sources.updates import delete_days
from playmart.streaming.tables import CURRENT_USERS
from tests.support.compare import to_multiset
from tests.support.rows import (
    append,
    make_fact,
    make_df,
    make_song_record,
    write_tables,
)


def test_write_is_not_visible_until_committed(spark, warehouse):
    uncommitted_table = warehouse.table(DIM_SONGS).append(
        make_df(spark, DIM_SONGS.schema, [make_song_record()])
    )
    before_df = warehouse.read(DIM_SONGS)
    uncommitted_table.commit()
    assert (before_df.count(), warehouse.read(DIM_SONGS).count()) == (0, 1)


def test_failed_write_leaves_table_unchanged(warehouse):
    append(warehouse, DIM_SONGS, [make_song_record()])
    table = warehouse.table(DIM_SONGS)
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn("title", raise_error("no").cast("string"))
        ).commit()
    assert to_multiset(warehouse.read(DIM_SONGS), "title") == {("Tide",): 1}


def test_conflicting_commit_is_rejected(warehouse):
    first_writer = warehouse.table(DIM_SONGS)
    second_writer = warehouse.table(DIM_SONGS)
    first_writer.note("by", "first").commit()
    with pytest.raises(ConcurrentChangeError):
        second_writer.note("by", "second").commit()
    assert warehouse.table(DIM_SONGS).notes["by"] == "first"


def test_latest_version_is_resolved_after_each_commit(warehouse):
    for version in range(2, 20):
        assert warehouse.table(DIM_SONGS).commit().version == version


def test_delete_days_rewrites_only_affected_files(warehouse):
    append(warehouse, FACT_SONGPLAYS, [make_fact(0, start_time=datetime(2024, 1, 1))])
    unaffected_files = warehouse.read(FACT_SONGPLAYS).inputFiles()
    append(
        warehouse,
        FACT_SONGPLAYS,
        [make_fact(day, start_time=datetime(2024, 2, day)) for day in (1, 2, 3)],
    )
    remaining_df = (
        delete_days(
            warehouse.table(FACT_SONGPLAYS), [(date(2024, 2, 2), date(2024, 2, 2))]
        )
        .commit()
        .read()
    )
    assert to_multiset(remaining_df, "songplay_id") == to_multiset([(0,), (1,), (3,)])
    assert set(unaffected_files) < set(remaining_df.inputFiles())


def test_delete_days_preserves_partition_column_values(spark, tmp_path):
    facts = [
        make_fact(
            day, start_time=datetime(2024, 1, day), level=["free", "paid"][day % 2]
        )
        for day in (1, 2, 3)
    ]
    make_df(spark, FACT_SONGPLAYS.schema, facts).write.partitionBy("level").parquet(
        f"{tmp_path}/fact_songplays.parquet"
    )
    updated_table = delete_days(
        Warehouse(spark, str(tmp_path)).table(FACT_SONGPLAYS),
        [(date(2024, 1, 1), date(2024, 1, 1))],
    )
    assert to_multiset(updated_table.read(), "songplay_id", "level") == to_multiset(
        [(2, "free"), (3, "paid")]
    )


def test_empty_append_creates_no_parts_or_files(warehouse):
    append(warehouse, DIM_SONGS, [])
    assert warehouse.table(DIM_SONGS).parts == () and unused_paths(warehouse) == []


def test_upsert_compacts_small_parts_without_rewriting_large_part(
    spark, warehouse, monkeypatch
):
    def make_user_updates(user_ids, day):
        rows = [
            (
                user_id,
                f"{hash((user_id, day))}",
                None,
                None,
                None,
                datetime(2024, 1, day),
            )
            for user_id in user_ids
        ]
        return make_df(spark, CURRENT_USERS.schema, rows)

    monkeypatch.setattr(updates, "_MOST_PARTS", 3)
    table = initial_table = updates.upsert(
        warehouse.create(CURRENT_USERS), make_user_updates(range(5000), 2)
    )
    for day in (1, 5, 4, 3):
        table = updates.upsert(table, make_user_updates([0], day))
    assert table.extends(initial_table) and len(table.parts) <= 3
    assert to_multiset(table.read().select(F.day("last_seen"))) == {(2,): 4999, (5,): 1}


def test_create_all_preserves_rows_and_reset_removes_them(warehouse):
    append(warehouse, DIM_SONGS, [make_song_record()])
    assert warehouse.create_all().read(DIM_SONGS).count() == 1
    warehouse.drop(FACT_SONGPLAYS)
    with pytest.raises(MissingTableError):
        warehouse.read(FACT_SONGPLAYS)
    for _ in range(2):
        warehouse.reset()
        for spec in WAREHOUSE_TABLES:
            assert (warehouse.read(spec).schema, warehouse.read(spec).count()) == (
                spec.schema,
                0,
            )


def test_modifying_clone_leaves_original_unchanged(spark, tmp_path):
    original = Warehouse(spark, write_tables(tmp_path, dim_songs=[make_song_record()]))
    original_contents = {path: path.read_bytes() for path in tmp_path.iterdir()}
    clone = original.clone()
    append(clone, DIM_SONGS, [make_song_record(song_id="S2")])
    assert clone.read(DIM_SONGS).count() == 2
    clone.reset()
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_contents


def test_unused_paths_lists_overwritten_and_uncommitted_parts(warehouse):
    append(warehouse, DIM_SONGS, [make_song_record()])
    initial_table = warehouse.table(DIM_SONGS)
    uncommitted_table = initial_table.overwrite(initial_table.read())
    initial_table.overwrite(initial_table.read()).commit()
    assert unused_paths(warehouse) == sorted(
        [*initial_table.parts, *uncommitted_table.parts]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_scope_removes_only_tables_created_by_its_jobs(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        run_concurrently(spark, materialize, [unscoped_df, unscoped_df])
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before and unscoped_df.count() == 3
