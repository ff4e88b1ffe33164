"""Test each audit on a small synthetic dataset against hand-calculated results."""

import json
from datetime import date, timedelta

import pytest

from tests.support.rows import (
    NOON,
    make_artist,
    make_event,
    make_fact,
    line,
    make_log_line,
    make_song_record,
    make_time_row,
    make_song_line,
    ts,
    make_user,
)
from tests.test_mapping import DEEPLY_NESTED_JSON

TODAY = NOON.date()


def test_check_required_columns(expect):
    expect(
        "check_required_columns",
        [
            ("dim_songs", "song_id", 2, 1),
            ("dim_artists", "artist_id", 2, 1),
            ("dim_users", "user_id", 1, 0),
            ("dim_time", "start_time", 2, 1),
            ("fact_songplays", "start_time", 8, 4),
            ("fact_songplays", "user_id", 8, 2),
            ("fact_songplays", "session_id", 8, 0),
        ],
        stg_songs=[
            make_song_record(),
            make_song_record(load_no=2),
            make_song_record(song_id=None, artist_id=None),
        ],
        stg_events=[
            make_event(),
            make_event(ts=None),
            make_event(ts="x"),
            make_event(userid=None),
            make_event(song_title="?", sessionid=None),
        ],
        dim_songs=[make_song_record()],
        dim_artists=[make_artist(), make_artist(location="Bay")],
    )


def test_check_dimension_keys(expect):
    expect(
        "check_dimension_keys",
        [("dim_songs", "S1", 3, "title,year"), ("dim_users", "-1", 2, "gender")],
        dim_songs=[
            make_song_record(),
            make_song_record(year=None),
            make_song_record(title="tide"),
            make_song_record(song_id="S2"),
        ],
        dim_artists=[make_artist()],
        dim_users=[
            make_user(user_id=-1, gender=None),
            make_user(user_id=-1, gender=""),
        ],
    )


def test_check_songplay_uniqueness(expect):
    facts = [
        make_fact(7),
        make_fact(3),
        make_fact(5, song_id="S2"),
        make_fact(1, session_id="010"),
        make_fact(2, user_id=2),
    ]
    expect(
        "check_songplay_uniqueness", [(NOON, 1, "10", 3, 2, 1, 3)], fact_songplays=facts
    )


def test_check_fact_references(expect):
    expect(
        "check_fact_references",
        [(1, True, False, True, False), (2, False, True, False, True)],
        fact_songplays=[
            make_fact(0),
            make_fact(1, song_id="s1", user_id=2),
            make_fact(2, artist_id="", start_time=NOON.max),
        ],
        dim_songs=[make_song_record(), make_song_record(year=1)],
        dim_artists=[make_artist()],
        dim_users=[make_user()],
        dim_time=[make_time_row(NOON)],
    )


def test_profile_staged_events(expect):
    values = ("", 1), ("é\U0001f3b5", 1), (None, 2), ("", None)
    expect(
        "profile_staged_events",
        [
            (1, "level", 4, 1, 2, 2, 2),
            (1, "status", 4, 1, 2, None, None),
            (1, "method", 4, 4, 0, 0, None),
        ],
        where="column_name IN ('level', 'status', 'method')",
        stg_events=[make_event(level=level, status=status) for level, status in values],
    )


def test_reconcile_events_to_facts(expect):
    outcome_counts = {
        "no_title": 1,
        "incomplete": 1,
        "unknown_title": 1,
        "unknown_artist": 1,
        "loaded": 2,
        "pending": 1,
    }
    dropped_events = [
        make_event(song_title=None, ts=None),
        make_event(song_title="?", sessionid=None),
        make_event(song_title="?"),
    ]
    expect(
        "reconcile_events_to_facts",
        [(1, *outcome_count) for outcome_count in outcome_counts.items()],
        stg_events=[
            *dropped_events,
            make_event(song_title="Ebb"),
            make_event(),
            make_event(ts=ts(milliseconds=999)),
            make_event(userid=2),
        ],
        dim_songs=[
            make_song_record(),
            make_song_record(song_id="S2"),
            make_song_record(song_id="S3", title="Ebb", artist_id="A9"),
        ],
        dim_artists=[make_artist()],
        fact_songplays=[make_fact(0), make_fact(1)],
    )


def test_late_arrivals(expect):
    late_events = [
        make_event(ts=ts(days=-1), load_no=5),
        make_event(ts=ts(hours=-23), load_no=5, song_title=None),
    ]
    events = [
        make_event(),
        make_event(ts=ts(days=-9)),
        make_event(load_no=2),
        make_event(ts="-1", load_no=2),
        *late_events,
    ]
    expected = [
        (2, date(1969, 12, 31), 1, 1, int(ts()) + 1),
        (5, date(2024, 11, 2), 2, 1, 86_400_000),
    ]
    expect("late_arrivals", expected, stg_events=events)


def test_lost_requests_counts_anonymous_and_invalid_timestamp_events_as_received(
    expect,
):
    edge_cases = [
        make_event(iteminsession=0, userid=None),
        make_event(iteminsession=2, ts="soon"),
    ]
    expect(
        "lost_requests",
        [(TODAY, 1, 0, 4, 0, 0.0)],
        stg_events=[*edge_cases, *(make_event(iteminsession=n) for n in (1, 3, 3))],
    )


def test_lost_requests(expect):
    items_by_user = {1: [0, 4], 2: [2], None: [0, 1, 7]}
    events = [
        make_event(userid=userid, iteminsession=item_no)
        for userid in items_by_user
        for item_no in items_by_user[userid]
    ]
    anonymous_event = make_event(userid=None, sessionid=11, iteminsession=1, ts=None)
    expect(
        "lost_requests",
        [(TODAY, 2, 1, 6, 2, 0.25), (None, 1, 1, 1, 1, 0.5)],
        stg_events=[*events, anonymous_event],
    )


@pytest.mark.parametrize(
    ("unusual", "alerts"),
    [
        ({}, []),
        ({9: 0}, [(9, 0, 4.0, "low")]),
        ({30: 7, 31: 6, 32: 2}, [(30, 7, 4.0, "high"), (32, 2, 4.0, "low")]),
    ],
)
def test_daily_volume_alerts(expect, unusual, alerts):
    events = [
        make_event(ts=ts(days=day))
        for day in range(42)
        for _ in range(unusual.get(day, 4))
    ]
    expected = [(TODAY + timedelta(day), *metrics) for day, *metrics in alerts]
    expect(
        "daily_volume_alerts",
        expected,
        "alert IS NOT NULL",
        stg_events=[*events, make_event(ts="5"), make_event(ts="-5")],
    )


def test_pending_user_changes(expect):
    changes = make_event(level="paid"), make_event(userid=2, last_name="", gender=None)
    expect(
        "pending_user_changes",
        [(1, 1, 0, 1, "level"), (2, 0, 1, 1, "last_name,gender")],
        dim_users=[make_user(user_id=user_id) for user_id in (1, 2, 3, 4)],
        stg_events=[*(make_event(userid=n) for n in (1, 3, 5)), *changes],
    )


def test_unmatched_titles(expect):
    events = [
        make_event(song_title="tide", userid=userid, load_no=n)
        for n, userid in enumerate((1, 1, None), 2)
    ]
    expect(
        "unmatched_titles",
        [("tide", 3, 1, 2, 4), ("", 1, 1, 1, None)],
        stg_events=[
            *events,
            make_event(),
            make_event(song_title=""),
            make_event(song_title=None),
        ],
        dim_songs=[make_song_record()],
        stg_songs=[
            make_song_record(title="tide", song_id=None),
            make_song_record(title="tide", load_no=4),
        ],
    )


def test_title_fanout(expect):
    expect(
        "title_fanout",
        [("Tide", 2, 1, 4, 3, 9)],
        stg_events=[make_event(), make_event(), make_event(ts=None)],
        dim_songs=[
            make_song_record(),
            make_song_record(song_id="S2"),
            make_song_record(song_id="S3", artist_id="A9"),
            make_song_record(title="Unplayed"),
        ],
        dim_artists=[make_artist(), make_artist(location="Bay")],
    )


def test_ignored_song_changes(expect):
    staged_songs = [
        make_song_record(),
        make_song_record(title="Ebb"),
        *(make_song_record(duration=None, artist_id="a1", load_no=n) for n in (4, 3)),
    ]
    expect(
        "ignored_song_changes",
        [
            ("S1", "Ebb", "A1", 1999, 200, 1, ""),
            ("S1", "Tide", "a1", 1999, None, 3, "artist_id,duration"),
        ],
        dim_songs=[make_song_record(), make_song_record(title="Ebb", year=None)],
        stg_songs=[
            *staged_songs,
            make_song_record(song_id="S2"),
            make_song_record(title="Ebb", year=None),
        ],
    )


def test_artist_identity_clusters(expect):
    names = [
        ("A2", " ÉLAN"),
        ("A3", "élan"),
        ("A3", "Reed"),
        ("A4", " "),
        ("A5", ""),
        (None, "Reed"),
    ]
    expect(
        "artist_identity_clusters",
        [
            ("A1", "A1", 3),
            ("A2", "A1", 3),
            ("A3", "A1", 3),
            ("A4", "A4", 1),
            ("A5", "A5", 1),
        ],
        dim_artists=[make_artist()],
        stg_songs=[
            make_song_record(artist_id=artist_id, artist_name=name)
            for artist_id, name in names
        ],
    )


def test_match_plays_to_one_song(expect):
    expect(
        "match_plays_to_one_song",
        [
            ("Tide", "Reed", 300, 2, 3, "S1", True, 100),
            ("Tide", None, 300, 1, 3, "S2", False, 10),
            ("?", None, None, 1, 0, None, None, None),
        ],
        stg_events=[
            *[make_event(artist_name="Reed", ev_length=300)] * 2,
            make_event(ev_length=300),
            make_event(song_title="?"),
        ],
        dim_songs=[
            make_song_record(),
            *(
                make_song_record(song_id=f"S{n}", artist_id="A2", duration=350 - 20 * n)
                for n in (2, 3)
            ),
        ],
        dim_artists=[make_artist()],
    )


def test_feed_key_drift(expect):
    raw_lines = [
        '{"ts": 1, "Ts": null, "ctx": {"in": 1}}',
        f'{{"ctx": {DEEPLY_NESTED_JSON}, "ts": null}}',
        f'{{"ts": {"9" * 1200}}}',
    ]
    expect(
        "feed_key_drift",
        [
            ("log", 7, "ts", 3, 1, 0.75, True),
            ("log", 7, "Ts", 1, 1, 0.25, False),
            ("log", 7, "ctx", 2, 0, 0.5, False),
        ],
        log_lines=list(
            map(
                line,
                [
                    *raw_lines,
                    "{}",
                    "[]",
                    f'{{"ts": {DEEPLY_NESTED_JSON.replace(json.dumps("]}"), "x")}}}',
                ],
            )
        ),
    )


def test_feed_overlap(expect):
    new_song = make_song_line(song_id="S2")
    other_song = make_song_line(song_id="S3")
    expect(
        "feed_overlap",
        [("songs", 7, 4, 2, 0, 1, 1), ("songs", 8, 3, 0, 2, 0, 1)],
        song_lines=[
            *map(line, [make_song_line(), new_song, "{"] * 2),
            *(line(text, 8) for text in (new_song, new_song, other_song)),
        ],
        stg_songs=[make_song_record(year=None, artist_name=None)],
    )


def test_feed_rejects(expect):
    invalid_line = make_log_line(userId="x", gender="FF")
    expect(
        "feed_rejects",
        [
            ("log", "a.json", 1, 7, "bad_value", "gender", invalid_line),
            ("songs", "a.json", 1, 7, "not_an_object", None, "[]"),
        ],
        log_lines=list(
            map(line, [invalid_line, " ", f'{{"other": {DEEPLY_NESTED_JSON}}}'])
        ),
        song_lines=[line("[]")],
    )


def test_counts_quarantined_rows(expect):
    expect(
        "rows_set_aside",
        [
            ("dim_artists", "artist_id", 1),
            ("dim_time", "start_time", 1),
            ("fact_songplays", "start_time", 2),
        ],
        stg_events=[
            make_event(),
            make_event(ts=None, userid=None),
            make_event(ts="x"),
            make_event(song_title="?", userid=None),
        ],
        stg_songs=[
            make_song_record(),
            *[make_song_record(song_id="S2", artist_id=None)] * 2,
        ],
    )
