"""Small tables of edge-case value combinations, skewed toward one user, session and song.

All data is synthetic, including the malformed lines.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.support.rows import make_time_row, ts

# The last two values sort differently by code point than by UTF-16 code unit.
_TEXTS = [
    None,
    "",
    " ",
    "ash",
    "Ash",
    " ash ",
    "Åsh",
    "Åsh",
    'say "ash"\\',
    "￮",
    "\U0001f3b5",
]
_TITLES = [*_TEXTS, "long " * 80, *(f"Title {number}" for number in range(12))]
_SONG_IDS = ["", "s1", "￮", "\U0001f3b5", *(f"S{number}" for number in range(24))]
_ARTIST_IDS = ["", "a1", *(f"A{number}" for number in range(12))]
_USER_IDS = [-1, 0, 2**40, *range(2, 14)]
_LEVELS = [None, "", "Paid", "free", "free", "free", "paid", "paid"]
_PAGES = [None, "nextsong", "NextSong", "NextSong", "Home", "Upgrade", "UpgradeDone"]
_LENGTHS = [None, 0, -5, 199, 200, 201, 10**18 - 1]
_USER_AGENTS = [None, "", "/", "Plain", '"Quill/4.3 (car)"', 'Qu"ill/1', "quill/2"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "-",
    "soon",
    " 5",
    "5\n",
    "+5",
    "1.5",
    "1e3",
    "٥",
    "12345678901234",
]
_EDGE_CASE_TIMESTAMPS = [
    "0",
    "-0",
    "007",
    "-1",
    "-1500",
    "9999999999999",
    "-9999999999999",
]
# Day, week, month and year boundaries, plus a time in New York's daylight saving gap.
_BASE_DATETIMES = [
    datetime(2024, 10, 1),
    datetime(2024, 10, 15),
    datetime(2024, 10, 16),
    datetime(2024, 10, 22),
    datetime(2024, 11, 15),
    datetime(2024, 12, 30),
    datetime(2025, 1, 1),
    datetime(2025, 2, 20),
    datetime(2025, 3, 9, 2, 30),
]
_OFFSETS_MS = [
    -1,
    0,
    1,
    999,
    1000,
    29_999,
    30_000,
    1_830_000,
    1_830_001,
    3_630_001,
    86_400_000,
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all nine tables, satisfying only the constraints that the warehouse enforces."""
    rng = random.Random(seed)
    events = [_make_event(rng) for _ in range(900)]
    events += [
        {**row, "load_no": rng.choice([row["load_no"], 7])}
        for row in rng.sample(events, 150)
    ]
    staged_songs = [_make_song_record(rng) for _ in range(70)]
    staged_songs += [{**row, "load_no": 5} for row in rng.sample(staged_songs, 15)]
    dim_records = [_make_song_record(rng) for _ in range(20)] + staged_songs[:10]
    songs = _get_distinct_rows(
        dim_records, "song_id", "title", "artist_id", "year", "duration"
    )
    songs.append({"song_id": "HIT", "title": "Hit", "artist_id": "STAR"})
    artists = _get_distinct_rows(dim_records[12:], "artist_id", "artist_name") + [
        {"artist_id": "STAR", "location": "Bay"}
    ]
    users = [{**row, "user_id": row["userid"]} for row in events[:14]] + [
        {**events[0], "user_id": 99}
    ]
    facts = _make_facts(rng, events, songs)
    start_times = sorted({row["start_time"] for row in facts})
    return {
        "stg_events": events,
        "stg_songs": staged_songs,
        "dim_songs": songs,
        "dim_artists": artists,
        "dim_users": _get_distinct_rows(
            users, "user_id", "first_name", "last_name", "gender", "level"
        ),
        "dim_time": [
            make_time_row(start_time)
            for start_time in start_times
            if rng.random() < 0.8
        ],
        "fact_songplays": facts,
        "log_lines": _make_feed_lines(
            rng, "log", [_make_log_object(rng) for _ in range(200)], clean_load=11
        ),
        "song_lines": _make_feed_lines(
            rng, "songs", [_make_song_object(rng) for _ in range(80)], clean_load=12
        ),
    }


def _make_event(rng: random.Random) -> dict:
    typical_ts = ts(rng.choice(_BASE_DATETIMES), milliseconds=rng.choice(_OFFSETS_MS))
    row = {
        "artist_name": rng.choice(_TEXTS),
        "first_name": rng.choice(_TEXTS[:4]),
        "last_name": rng.choice(_TEXTS[-2:]),
        "gender": rng.choice([None, "", "F", "X"]),
        "iteminsession": rng.choice([None, -1, 0, 1, 2, 5, 2**31 - 1]),
        "ev_length": rng.choice(_LENGTHS),
        "level": rng.choice(_LEVELS),
        "location": rng.choice(_TEXTS[:4]),
        "page": rng.choice(_PAGES),
        "sessionid": rng.choice([None, -3, 1, 1, 1, 2**40]),
        "song_title": (
            "Hit" if rng.random() < 1 / 3 else rng.choice([*_TITLES, "Never delivered"])
        ),
        "status": rng.choice([None, 200, 399, 400, 503]),
        "ts": rng.choices(
            [
                typical_ts,
                rng.choice(_EDGE_CASE_TIMESTAMPS),
                rng.choice(_INVALID_TIMESTAMPS),
            ],
            [8, 1, 1],
        )[0],
        "useragent": rng.choice(_USER_AGENTS),
        "userid": rng.choice([None, *_USER_IDS]),
        "load_no": rng.choice([0, 2, 7]),
    }
    return {**row, "userid": 1, "sessionid": 1} if rng.random() < 1 / 3 else row


def _make_song_record(rng: random.Random) -> dict:
    return {
        "song_id": rng.choice([None, *_SONG_IDS]),
        "title": rng.choice(_TITLES),
        "artist_id": rng.choice([None, *_ARTIST_IDS]),
        "artist_name": rng.choice(
            [*_TEXTS, *(f"Band {number}" for number in range(200))][
                : rng.choice([5, 211])
            ]
        ),
        "artist_location": rng.choice(_TEXTS[:3]),
        "artist_latitude": rng.choice([None, -90]),
        "year": rng.choice([None, -15, 0, 5, 1999, 2000]),
        "duration": rng.choice(_LENGTHS),
        "load_no": rng.choice([0, 2, 5]),
    }


def _get_distinct_rows(rows: list[dict], key_col: str, *other_cols: str) -> list[dict]:
    values = dict.fromkeys(
        tuple(row[name] for name in (key_col, *other_cols))
        for row in rows
        if row[key_col] is not None
    )
    return [dict(zip((key_col, *other_cols), row)) for row in values]


def _make_facts(
    rng: random.Random, events: list[dict], songs: list[dict]
) -> list[dict]:
    facts = []
    for index, row in enumerate(events):
        if (
            row["ts"] in _INVALID_TIMESTAMPS
            or None in (row["userid"], row["sessionid"])
            or rng.random() < 0.4
        ):
            continue
        song = rng.choice(
            [song for song in songs if song["title"] == row["song_title"]]
            or [_make_song_record(rng)]
        )
        facts.append(
            {
                "songplay_id": 5000 - 3 * index,
                "start_time": datetime(1970, 1, 1)
                + timedelta(seconds=int(int(row["ts"]) / 1000)),
                "user_id": row["userid"],
                "level": row["level"],
                "song_id": song["song_id"] or "",
                "artist_id": song["artist_id"] or "",
                "session_id": str(row["sessionid"]),
                "location": row["location"],
                "user_agent": row["useragent"],
            }
        )
    return facts


def _make_log_object(rng: random.Random) -> dict:
    row = _make_event(rng)
    device = {
        "device": {
            "os": rng.choice(["Nimbrel", 7, None]),
            "build": rng.choice([3, "4", "", "beta", 2**31]),
        }
    }
    return {
        rng.choice(["userId", "userId", "userId", "userid"]): rng.choice(
            [row["userid"], str(row["userid"] or "")]
        ),
        "sessionId": row["sessionid"],
        "song": row["song_title"],
        "ts": row["ts"],
        "page": row["page"],
        "level": row["level"],
        "length": rng.choice([218.93, "-90.54", "", None, 7]),
        "ctx": rng.choice(
            [
                None,
                "none",
                [],
                {"device": 1, "tests": "a"},
                {**device, "tests": ["b", "c"]},
                device,
            ]
        ),
    }


def _make_song_object(rng: random.Random) -> dict:
    return {
        **_make_song_record(rng),
        "duration": rng.choice([200.9, "200.1", 201]),
        "tags": [rng.choice(_TEXTS)],
    }


def _make_feed_lines(
    rng: random.Random, feed: str, records: list[dict], clean_load: int
) -> list[dict]:
    lines = []
    for line_no, record in enumerate([*records, *records[:20]], 1):
        load_no = rng.choice([11, 12, 14])
        line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        bad_value_line = json.dumps(
            {**record, "gender": "FF", "status": 2**31, "year": "1999.0"}
        )
        if load_no != clean_load and rng.random() < 0.2:
            line = rng.choice(
                [
                    line[:-1],
                    f"[{line}]",
                    f"{line} {line}",
                    "plain text",
                    "null",
                    bad_value_line,
                ]
            )
        elif rng.random() < 0.1:
            line = rng.choice(["", " \t", f" {line}\r"])
        file_path = f"{feed}/{load_no}/{rng.choice(['a b+c%20.json', '_late.json'])}"
        lines.append(
            {
                "file_path": file_path,
                "line_no": line_no,
                "load_no": load_no,
                "line": line,
            }
        )
    return lines
