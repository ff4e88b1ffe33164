"""Tests for staging directories of feed files. Input lines are synthetic, and some are intentionally malformed."""

import gzip
import json
from dataclasses import replace

import pytest

from playmart.plans import repairs, runs
from playmart.plans.audit import file_counts, unused_paths
from playmart.plans.staging import RejectedLineError
from playmart.schemas import FEED_REJECTS, STG_EVENTS, STG_SONGS
from playmart.sources.feeds import LOG_FEED
from tests.support.compare import to_multiset
from tests.support.rows import make_log_line, make_song_line, write_lines
from tests.support.sessions import configured


def test_every_non_blank_line_is_staged_or_rejected(
    spark, warehouse, settings, tmp_path
):
    write_lines(
        tmp_path / "log/a b+c%20/1.json",
        make_log_line(),
        "",
        make_log_line(userId="x"),
        make_log_line(),
        "{",
    )
    write_lines(tmp_path / "songs/deep/er/1.json", make_song_line())
    assert to_multiset(runs.stage(spark, settings)) == to_multiset(
        [("stg_events", 0, 1, 2, 2, 2), ("stg_songs", 0, 0, 0, 1, 1)]
    )
    assert to_multiset(warehouse.read(STG_SONGS), "song_id", "duration") == {
        ("S1", 200): 1
    }
    assert to_multiset(warehouse.read(FEED_REJECTS)) == to_multiset(
        [
            (
                "log",
                "a b+c%20/1.json",
                3,
                1,
                "bad_value",
                "userid",
                make_log_line(userId="x"),
            ),
            ("log", "a b+c%20/1.json", 5, 1, "not_an_object", None, "{"),
        ]
    )
    assert to_multiset(file_counts(spark, warehouse.location)) == to_multiset(
        [("log", "a b+c%20/1.json", 2, 2, 2), ("songs", "deep/er/1.json", 1, 0, 1)]
    )


def test_restaging_appends_with_next_load_number(spark, warehouse, settings, tmp_path):
    write_lines(tmp_path / "log/1.json", make_log_line(page="plain"))
    runs.stage(spark, settings)
    write_lines(tmp_path / "log/load_no=40/1.json", make_log_line(page="numbered"))
    runs.stage(spark, settings)
    assert to_multiset(warehouse.read(STG_EVENTS), "page", "load_no") == to_multiset(
        [("plain", 1), ("plain", 2), ("numbered", 40)]
    )


def test_staged_log_path_is_unused_after_compaction(
    spark, warehouse, settings, tmp_path
):
    write_lines(tmp_path / "log/1.json", make_log_line())
    write_lines(tmp_path / "songs/1.json", make_song_line())
    runs.stage(spark, settings)
    (staged_path,) = warehouse.table(STG_EVENTS).parts
    assert unused_paths(warehouse) == []
    repairs.compact_events(warehouse)
    assert unused_paths(warehouse) == [staged_path.removesuffix("/load=1")]


def test_rejects_keep_line_numbers_across_file_splits(
    spark, warehouse, settings, tmp_path
):
    bad_line_numbers = {1, 2, 57, 311, 400}
    write_lines(
        tmp_path / "log/long.json",
        *(
            f"line {n}" if n in bad_line_numbers else make_log_line()
            for n in range(1, 401)
        ),
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        runs.stage(spark, settings)
    assert to_multiset(warehouse.read(FEED_REJECTS), "line_no", "line") == to_multiset(
        (n, f"line {n}") for n in bad_line_numbers
    )


def test_reads_gzip_files_and_crlf_line_endings(spark, warehouse, settings, tmp_path):
    (tmp_path / "log/1.json.gz").write_bytes(
        gzip.compress(f"{make_log_line()}\r\n{make_log_line()}".encode())
    )
    runs.stage(spark, settings)
    assert to_multiset(warehouse.read(STG_EVENTS), "userid") == {(1,): 2}


def test_configured_mapping_overrides_default(spark, warehouse, settings, tmp_path):
    paths = [*LOG_FEED.mapping.paths[:-1], "$.account.id"]
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": paths}))
    write_lines(tmp_path / "log/1.json", make_log_line(account={"id": 77}))
    runs.stage(spark, replace(settings, log_mapping=str(tmp_path / "paths.json")))
    assert to_multiset(warehouse.read(STG_EVENTS), "userid", "song_title") == {
        (77, "Tide"): 1
    }


@pytest.mark.parametrize("feed, staged", [("log", (0, 0)), ("songs", (1, 0))])
def test_strict_staging_stops_at_feed_with_malformed_line(
    spark, warehouse, settings, tmp_path, feed, staged
):
    write_lines(tmp_path / "log/good.json", make_log_line())
    write_lines(tmp_path / "songs/good.json", make_song_line())
    write_lines(tmp_path / feed / "bad.json", "{}", "cut o")
    with pytest.raises(RejectedLineError, match=f"{feed} feed: line 2 of bad.json"):
        runs.stage(spark, replace(settings, strict=True))
    assert (
        warehouse.read(STG_EVENTS).count(),
        warehouse.read(STG_SONGS).count(),
    ) == staged


def test_strict_retry_does_not_duplicate_rejects(spark, warehouse, settings, tmp_path):
    for lines in (["cut o"], ["cut o"], ["cut o", "cut o"]):
        write_lines(tmp_path / "songs/bad.json", *lines)
        with pytest.raises(RejectedLineError):
            runs.stage(spark, replace(settings, strict=True))
    assert to_multiset(warehouse.read(FEED_REJECTS), "line_no") == to_multiset(
        [(1,), (2,)]
    )


def test_stages_hidden_files_but_skips_marker_and_temporary_files(
    spark, warehouse, settings, tmp_path
):
    load_no_by_path = {
        "a.json": 1,
        "_late.json": 1,
        "_retry/.deep/b [1].json": 1,
        "_a=b/c.json": 1,
        "load_no=7/.d.json": 7,
    }
    for path in (
        *load_no_by_path,
        "_SUCCESS",
        ".gone.json.crc",
        "_temporary/0/e.json",
        "_retry/_SUCCESS",
        "f.json._COPYING_",
    ):
        write_lines(tmp_path / "log" / path, make_log_line(), "cut o")
    runs.stage(spark, settings)
    assert to_multiset(
        warehouse.table(STG_EVENTS).read("file_path"), "file_path", "load_no"
    ) == to_multiset(load_no_by_path.items())
    assert to_multiset(
        warehouse.read(FEED_REJECTS), "file_path", "line_no"
    ) == to_multiset((path, 2) for path in load_no_by_path)
