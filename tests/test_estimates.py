"""Test that approximate queries stay within their error bounds, measured against exact results."""

import math
import random
from collections import Counter

import pytest

from playmart.quality.matching import approx_title_matches
from playmart.reports import estimates
from playmart.sources.sql import LOGGED_EVENTS_CTE
from tests.support.compare import to_multiset, run_sql
from tests.support.rows import make_event, make_fact, make_song_record, ts, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write high-cardinality tables with more users, titles and sessions than any sketch can track exactly."""
    rng = random.Random(0)
    events = [
        make_event(
            userid=rng.randrange(40_000),
            song_title=f"Title {int(50_000 ** rng.random())}",
            ts=ts(milliseconds=rng.randrange(20 * 86_400_000)),
        )
        for _ in range(120_000)
    ]
    facts = [
        make_fact(
            n, user_id=rng.randrange(60_000), artist_id=f"A{int(400 ** rng.random())}"
        )
        for n in range(120_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), stg_events=events, fact_songplays=facts
    )


@pytest.fixture(params=["large_sample", "crowded", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_close(pairs, tolerance, min_fraction, max_tolerance):
    """Assert that at least `min_fraction` of the (estimate, exact) pairs are within `tolerance`.

    All pairs must be within `max_tolerance`. Both tolerances are (relative, absolute) tuples.
    """

    def count_within(rel_tol, abs_tol):
        return sum(
            abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
            for estimate, exact in pairs
        )

    assert count_within(*tolerance) >= min_fraction * len(pairs) and count_within(
        *max_tolerance
    ) == len(pairs)


def test_artist_listeners(spark, tables):
    exact = run_sql(
        tables,
        "SELECT artist_id, count(*), count(DISTINCT user_id) FROM fact_songplays GROUP BY 1",
    )
    expected = {row[:2]: row[2] for row in exact.fetchall()}
    actual = {
        row[:2]: row[2]
        for row in estimates.approx_artist_listeners(spark, tables).collect()
    }
    assert actual.keys() == expected.keys() and all(actual.values())
    assert_close(
        [(actual[key], expected[key]) for key in expected], (0.05, 2), 0.99, (0.2, 4)
    )


def test_active_users(spark, tables):
    query = f"""
        WITH {LOGGED_EVENTS_CTE}
        SELECT grain, date_trunc(grain, moment)::DATE, count(*), count(DISTINCT userid)
        FROM logged, unnest(['day', 'week', 'month']) grains(grain)
        WHERE userid IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
    """
    expected = {row[:3]: row[3] for row in run_sql(tables, query).fetchall()}
    actual = {
        row[:3]: row[3]
        for row in estimates.approx_active_users(spark, tables).collect()
    }
    assert actual.keys() == expected.keys()
    assert_close(
        [(actual[key], expected[key]) for key in expected], (0.03, 2), 0.95, (0.1, 3)
    )


def test_session_length_quantiles(spark, tables):
    query = f"""
        WITH {LOGGED_EVENTS_CTE},
        sessions AS (
            SELECT date_trunc('month', min(moment))::DATE AS month, max(millis) - min(millis) AS length FROM logged
            WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND moment IS NOT NULL GROUP BY userid, sessionid
        )
        SELECT month, list(length ORDER BY length) FROM sessions GROUP BY month
    """
    lengths_by_month = dict(run_sql(tables, query).fetchall())
    rows = estimates.approx_session_length_quantiles(spark, tables).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (m, p, len(lengths_by_month[m])) for m in lengths_by_month for p in (50, 90, 99)
    )
    for month, percentile, session_count, length in rows:
        ranks = [
            rank
            for rank, value in enumerate(lengths_by_month[month], 1)
            if value == length
        ]
        assert (
            min(abs(rank - session_count * percentile / 100) for rank in ranks)
            <= 0.005 * session_count + 1
        )


def test_hot_titles(spark, tables, at_scale):
    exact = run_sql(
        tables,
        "SELECT song_title, count(*) FROM stg_events WHERE song_title IS NOT NULL GROUP BY 1",
    )
    expected = dict(exact.fetchall())
    total = sum(expected.values())
    rows = estimates.approx_hot_titles(spark, tables).collect()
    assert {title for title in expected if expected[title] >= 0.005 * total} <= {
        row.song_title for row in rows
    }
    for title, estimate, total_plays in rows:
        assert expected[title] >= 0.0025 * total and total_plays == total
        assert abs(estimate - expected[title]) <= math.ceil(0.001 * total)


def test_title_matches_returns_all_pairs_within_edit_distance_one(spark, tmp_path):
    rng = random.Random(0)
    alphabet = "abAé \U0001f3b5"
    titles = {
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 16, 17, 70])))
        for _ in range(150)
    }
    played_titles = []
    for title in sorted(titles) * 3:
        index = rng.randrange(len(title) + 1)
        played_titles.append(
            title[:index]
            + rng.choice(["", "ab", *alphabet])
            + title[index + rng.randint(0, 1) :]
        )
    location = write_tables(
        tmp_path,
        dim_songs=[
            make_song_record(song_id=f"S{n}", title=title)
            for n, title in enumerate([None, *titles, *titles])
        ],
        stg_events=[make_event(song_title=title) for title in [None, *played_titles]],
    )
    expected = [
        (played_title, title, distance, play_count)
        for played_title, play_count in Counter(played_titles).items()
        for title in titles
        if played_title not in titles and played_title.strip(" ") and title.strip(" ")
        if (
            distance := _capped_edit_distance(
                played_title.strip(" ").lower(), title.strip(" ").lower()
            )
        )
        < 2
    ]
    assert {row[2] for row in expected} == {0, 1}
    assert to_multiset(approx_title_matches(spark, location)) == to_multiset(expected)


def _capped_edit_distance(a, b):
    if a == b:
        return 0
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return 1 if a[1:] == b or a == b[1:] or a[1:] == b[1:] else 2
