"""Tests comparing each exact report with hand-computed results on small synthetic datasets."""

from datetime import date, datetime, timedelta

from tests.support.rows import (
    NOON,
    make_artist,
    make_event,
    make_fact,
    make_song_record,
    make_time_row,
    ts,
    make_user,
)

# NOON falls on Sunday, 3 November 2024.
MONDAY = NOON + timedelta(1)
WEEK = date(2024, 10, 28)
NEXT_WEEK = date(2024, 11, 4)


def make_facts(*plays):
    return [make_fact(songplay_id, **play) for songplay_id, play in enumerate(plays)]


def in_month(month, **values):
    return {"start_time": datetime(2024, month, 28), **values}


def test_top_songs_weekly(expect):
    other_plays = [{"song_id": f"T{n:02}"} for n in range(11)]
    other_chart_rows = [
        (WEEK, rank, f"T{rank - 2:02}", None, 1, 1) for rank in range(2, 11)
    ]
    expect(
        "top_songs_weekly",
        [
            (WEEK, 1, "S1", "Ebb", 3, 2),
            *other_chart_rows,
            (NEXT_WEEK, 1, "S1", "Ebb", 1, 1),
        ],
        fact_songplays=make_facts(
            {}, {}, {"user_id": 2}, {"start_time": MONDAY}, *other_plays
        ),
        dim_songs=[make_song_record(title=title) for title in ("Tide", "Ebb", None)],
    )


def test_top_artists_by_location(expect):
    two_listener_plays = [{"artist_id": "A2", "user_id": user_id} for user_id in (1, 2)]
    expect(
        "top_artists_by_location",
        [
            (None, 1, "A2", None, 2, 2),
            (None, 2, "A1", "", 1, 3),
            (None, 3, "A0", None, 1, 1),
            ("", 1, "A1", "", 1, 1),
        ],
        fact_songplays=make_facts(
            {}, {}, {}, *two_listener_plays, {"artist_id": "A0"}, {"location": ""}
        ),
        dim_artists=[make_artist(), make_artist(artist_name="")],
    )


def test_plays_by_release_decade(expect):
    expect(
        "plays_by_release_decade",
        [(1990, 2, 1, 2, 500), (None, 2, 2, 1, 200)],
        fact_songplays=make_facts(
            {}, {"user_id": 2}, {"song_id": "S2"}, {"song_id": "S3"}
        ),
        dim_songs=[
            make_song_record(),
            make_song_record(year=1980, duration=250),
            make_song_record(song_id="S2", year=0),
        ],
    )


def test_artist_catalog_coverage(expect):
    expect(
        "artist_catalog_coverage",
        [
            ("A1", 2, 1, 2, 0.5, MONDAY),
            ("A2", 1, 1, 2, 1.0, MONDAY),
            ("A3", 0, 0, 0, None, None),
        ],
        fact_songplays=make_facts({}, {"artist_id": "A3", "start_time": MONDAY}),
        dim_songs=[
            make_song_record(),
            make_song_record(year=1),
            make_song_record(song_id="S2"),
            make_song_record(artist_id="A2"),
        ],
        dim_artists=[
            make_artist(location="Bay"),
            *(make_artist(artist_id=f"A{n}") for n in (1, 2, 3)),
        ],
    )


def test_artist_monthly_trend(expect):
    expect(
        "artist_monthly_trend",
        [
            ("A1", date(2024, 1, 1), 2, 0, None, 2, 1.0),
            ("A1", date(2024, 2, 1), 1, 2, 0.5, 3, 0.5),
            ("A1", date(2024, 4, 1), 1, 0, None, 4, 1.0),
            ("A2", date(2024, 2, 1), 1, 0, None, 1, 0.5),
        ],
        fact_songplays=make_facts(
            *map(in_month, (1, 1, 2, 4)), in_month(2, artist_id="A2")
        ),
    )


def test_songs_played_together(expect):
    sessions = ["ABB", "BA", "ABC", "AC", "B", "B"]
    plays = [
        {"user_id": user_id, "song_id": song_id}
        for user_id, song_ids in enumerate(sessions)
        for song_id in song_ids
    ]
    expect(
        "songs_played_together",
        [("A", "B", 3, 4, 5, 0.5)],
        fact_songplays=make_facts(*plays),
    )


def test_plays_calendar_rollup(expect):
    rollup_keys = [
        ("month", 2024, 11, None),
        ("year", 2024, None, None),
        ("all", None, None, None),
    ]
    expect(
        "plays_calendar_rollup",
        [
            ("day", 2024, 11, 3, 2, 1, 2, 1),
            ("day", 2024, 11, 4, 1, 0, 1, 1),
            *((*key, 3, 1, 2, 1) for key in rollup_keys),
        ],
        fact_songplays=make_facts(
            {"level": "paid"},
            {"user_id": 2, "level": "Paid"},
            {"start_time": MONDAY},
            in_month(1),
        ),
        dim_time=[make_time_row(NOON), make_time_row(MONDAY)],
    )


def test_plays_by_hour_and_weekday(expect):
    expect(
        "plays_by_hour_and_weekday",
        [
            ("free", 0, 12, 3, 2, 0.75),
            ("free", 1, 12, 1, 1, 0.25),
            (None, 0, 12, 1, 1, 1.0),
        ],
        fact_songplays=make_facts(
            {}, {}, {"user_id": 2}, {"start_time": MONDAY}, {"level": None}, in_month(1)
        ),
        dim_time=[make_time_row(NOON), make_time_row(MONDAY)],
    )


def test_listening_by_gender_and_level(expect):
    expect(
        "listening_by_gender_and_level",
        [
            ("F", "free", 3, 2, 2, 1.5),
            ("F", "paid", 1, 1, 1, 1.0),
            (None, "free", 1, 1, 1, 1.0),
        ],
        fact_songplays=make_facts(
            {}, {}, {"user_id": 2}, {"level": "paid"}, {"user_id": 3}
        ),
        dim_users=[
            make_user(),
            make_user(gender="M"),
            make_user(gender=None),
            make_user(user_id=2),
        ],
    )


def test_retention_cohorts(expect):
    january = date(2024, 1, 1)
    april = date(2024, 4, 1)
    expect(
        "retention_cohorts",
        [(january, 0, 2, 2, 1.0), (january, 3, 1, 2, 0.5), (april, 0, 1, 1, 1.0)],
        fact_songplays=make_facts(
            *map(in_month, (1, 4, 4)), in_month(1, user_id=2), in_month(4, user_id=3)
        ),
    )


def test_user_listening_profile(expect):
    days = [NOON + timedelta(day) for day in (0, 0, 2, 3, 4, 6)]
    plays = [
        {"start_time": day, "artist_id": name, "song_id": name}
        for day, name in zip(days, "BBCAAD")
    ]
    expect(
        "user_listening_profile",
        [
            (1, 6, 4, 4, NOON, days[-1], 5, 3, "A", 2),
            (2, 1, 1, 1, NOON, NOON, 1, 1, "A1", 1),
        ],
        fact_songplays=make_facts(*plays, {"user_id": 2}),
    )


def test_active_users_rolling(expect):
    visits = [(1, 0), (1, 0), (2, 6), (3, 7), (2, 28), (None, 29)]
    counts_by_day = {
        0: (1, 1, 1, 1),
        6: (1, 2, 2, 1),
        7: (1, 2, 3, 1),
        28: (1, 1, 2, 0),
    }
    expect(
        "active_users_rolling",
        [
            (NOON.date() + timedelta(day), *counts)
            for day, counts in counts_by_day.items()
        ],
        stg_events=[
            make_event(userid=user_id, ts=ts(days=day)) for user_id, day in visits
        ],
    )


def test_upgrade_funnel(expect):
    journeys = [
        "Home Upgrade Home UpgradeDone",
        "UpgradeDone Upgrade",
        "Home",
        "upgrade",
    ]
    events = [
        make_event(userid=100 + n, page=page, ts=ts(minutes=30 * step))
        for n, pages in enumerate(journeys)
        for step, page in enumerate(pages.split())
    ]
    paid_user_event = make_event(userid=5, level="paid", page="Upgrade")
    expect(
        "upgrade_funnel",
        [(date(2024, 11, 1), 4, 2, 1, 0.25, 1.5)],
        stg_events=[*events, paid_user_event],
    )


def test_error_rates_by_client(expect):
    requests = [
        ('"Quill/4"', 399, 1),
        ("Quill/5/x", 400, 1),
        ("Quill", 500, 1),
        ("Quill/", 404, None),
        (None, 200, 1),
    ]
    expect(
        "error_rates_by_client",
        [(WEEK, "Quill", 4, 3, 0.75, 1), (WEEK, None, 1, 0, 0.0, 0)],
        stg_events=[
            make_event(),
            *(
                make_event(useragent=agent, status=status, userid=user_id)
                for agent, status, user_id in requests
            ),
        ],
    )


def test_session_summary(expect):
    last_event = make_event(
        ts=ts(days=1, milliseconds=5), page=None, song_title=None, status=404
    )
    expect(
        "session_summary",
        [(1, 10, NOON, MONDAY + timedelta(milliseconds=5), 3, 2, 1, 1, "Home", None)],
        stg_events=[
            make_event(),
            make_event(load_no=2),
            make_event(page="Home"),
            last_event,
            make_event(userid=None),
            make_event(ts="x"),
        ],
    )


def test_page_transitions(expect):
    visits = [
        (0, None, "Z"),
        (0, 1, "B"),
        (0, 1, "A"),
        (0, 1, "A"),
        (1, 0, "A"),
        (2, 0, "A"),
    ]
    expect(
        "page_transitions",
        [
            ("Z", "A", 1, 1.0),
            ("A", "B", 1, 0.5),
            ("B", "A", 1, 1.0),
            ("A", "A", 1, 0.5),
        ],
        stg_events=[
            *(
                make_event(ts=ts(seconds=offset), iteminsession=item_no, page=page)
                for offset, item_no, page in visits
            ),
            make_event(userid=2),
        ],
    )


def test_song_skip_rates(expect):
    requests = [(0, "Tide"), (0, "Tide"), (0, None), (29_999, "Tide"), (59_999, "Last")]
    events = [
        make_event(ts=ts(milliseconds=offset), song_title=title)
        for offset, title in requests
    ]
    expect(
        "song_skip_rates",
        [("Tide", 2, 2, 1, 0.5), ("Last", 1, 0, 0, None)],
        stg_events=events,
    )


def test_peak_concurrent_plays(expect):
    midnight = datetime(2024, 11, 4)
    plays = [
        (1, -100, 500),
        (1, -50, 10),
        (1, -50, 60),
        (2, -40, 10**17),
        (3, 10, 5),
        (4, -40, 0),
        (5, 200_000, 1),
    ]
    expect(
        "peak_concurrent_plays",
        [
            (date(2024, 11, 3), 3, 2, midnight - timedelta(seconds=40)),
            (date(2024, 11, 4), 1, 2, midnight),
            (date(2024, 11, 6), 1, 2, midnight + timedelta(seconds=200_000)),
        ],
        stg_events=[
            make_event(
                sessionid=session_id, ts=ts(midnight, seconds=offset), ev_length=length
            )
            for session_id, offset, length in plays
        ],
    )
