"""End-to-end CLI tests, from config file to output."""

import json

import pytest

from playmart.cli import main
from tests.support.rows import make_log_line, make_song_line, write_lines


@pytest.fixture
def run(spark, tmp_path):
    folders = {"warehouse": "warehouse", "log_folder": "log", "song_folder": "songs"}
    write_lines(
        tmp_path / "playmart.toml",
        *(f"{key} = '{tmp_path / name}'" for key, name in folders.items()),
    )
    return lambda *arguments: main(
        ["--config", str(tmp_path / "playmart.toml"), *arguments]
    )


def test_load_rebuild_and_query_end_to_end(run, tmp_path, capsys):
    write_lines(
        tmp_path / "log/1.json",
        make_log_line(),
        make_log_line(),
        make_log_line(song="Ebb", userId=2),
    )
    write_lines(
        tmp_path / "songs/1.json",
        make_song_line(),
        make_song_line(song_id="S2", title="Ebb"),
    )
    assert run("reset") == run("load") == 0
    assert (
        run("upkeep", "rebuild_days", "first_day=2024-11-01", "last_day=2024-11-30")
        == 0
    )

    assert (
        run(
            "--output",
            str(tmp_path / "chart"),
            "--format",
            "json",
            "query",
            "top_songs_weekly",
            "places=1",
        )
        == 0
    )
    chart = [
        json.loads(line)
        for file in tmp_path.glob("chart/*.json")
        for line in file.read_text().splitlines()
    ]
    assert [(row["title"], row["plays"]) for row in chart] == [("Tide", 2)]

    assert (
        run("upkeep", "write_wide_plays")
        == run("sql", "SELECT count(*) || ' plays' FROM wide_plays")
        == 0
    )
    assert "3 plays" in capsys.readouterr().out
    assert run("unused") == 0
    assert "fact_songplays/data/" in capsys.readouterr().out


def test_reports_missing_feed_folder(run, capsys):
    assert (run("create"), run("load")) == (0, 1)
    assert "the folder of the log feed does not exist" in capsys.readouterr().err


def test_reports_missing_table(run, capsys):
    assert run("merge") == 1
    assert "there is no table dim_songs" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "nothing"],
        ["query", "top_songs_weekly", "place=1"],
        ["upkeep", "rebuild_days", "first_day=2024-01-01"],
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "warehouse = 1",
        "warehouse = 'a'\nstrikt = true",
        "warehouse = 'a'\nstrict = 1",
    ],
)
def test_rejects_invalid_config(run, tmp_path, text):
    write_lines(tmp_path / "playmart.toml", text)
    with pytest.raises(SystemExit, match="2"):
        run("create")
