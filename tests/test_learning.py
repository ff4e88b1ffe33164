"""Test model outputs against exact solutions and held-out plays."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from playmart.learning.lapse import predict_user_lapse
from playmart.learning.segments import listener_segments
from playmart.learning.song_flow import (
    similar_songs,
    similar_songs_learned,
    count_song_transitions,
    song_rank_by_transitions,
)
from playmart.schemas import FACT_SONGPLAYS
from playmart.sources.sql import LOGGED_EVENTS_CTE
from playmart.sources.warehouse import read_table
from tests.support.compare import to_multiset, run_sql
from tests.support.rows import NOON, make_event, make_fact, ts, write_tables


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_song_pagerank_matches_exact_solution(spark, request, name):
    assert_ranks_are_exact(spark, request.getfixturevalue(name))


def test_song_pagerank_converges_on_long_chain_ending_in_cycle(
    spark, at_scale, tmp_path
):
    songs = [*range(40), 38, 39, 38]
    facts = [
        make_fact(n, song_id=f"S{song}", start_time=NOON + timedelta(minutes=n))
        for n, song in enumerate(songs)
    ]
    assert_ranks_are_exact(
        spark,
        write_tables(
            tmp_path, fact_songplays=[*facts, make_fact(99, user_id=2, song_id="Alone")]
        ),
    )


def assert_ranks_are_exact(spark, location):
    facts = run_sql(
        location, "SELECT user_id, session_id, start_time, song_id FROM fact_songplays"
    ).fetchall()
    songs = sorted({row[3] for row in facts})
    deduped_plays = sorted(
        {row[:3]: row for row in sorted(facts, reverse=True)}.values()
    )
    transitions = np.zeros((len(songs), len(songs)))
    for prev, curr in pairwise(deduped_plays):
        if prev[:2] == curr[:2] and prev[3] != curr[3]:
            transitions[songs.index(prev[3]), songs.index(curr[3])] += 1
    in_counts = transitions.sum(axis=0)
    out_counts = transitions.sum(axis=1)
    transition_probs = np.where(
        out_counts[:, None] > 0,
        transitions / np.maximum(out_counts[:, None], 1),
        1 / len(songs),
    )
    scores = np.linalg.solve(
        np.eye(len(songs)) - 0.85 * transition_probs.T,
        np.full(len(songs), 0.15 / len(songs)),
    )

    rows = sorted(song_rank_by_transitions(spark, location).collect())
    assert [row[:3] for row in rows] == list(zip(songs, in_counts, out_counts))
    assert [row.score for row in rows] == pytest.approx(scores, rel=1e-3)
    assert sum(row.score for row in rows) == pytest.approx(1)


def test_similar_songs_mostly_share_a_genre(spark, tmp_path):
    rng = random.Random(0)
    facts = [
        make_fact(-n, user_id=-n, song_id=f"{n}-alone", artist_id=f"{n}")
        for n in (3, 9)
    ]
    for session in range(600):
        for step in range(8):
            genre = session % 6 if rng.random() < 0.95 else rng.randrange(6)
            play = {
                "user_id": session,
                "artist_id": f"{genre}",
                "start_time": NOON + timedelta(minutes=step),
            }
            # Song 99 of each genre shares its title with song 0, so it is never a play's minimum song_id.
            for song in [rng.randrange(25)] if rng.random() < 0.95 else [0, 99]:
                facts.append(make_fact(len(facts), song_id=f"{genre}-{song}", **play))
    rows = similar_songs_learned(
        spark, write_tables(tmp_path, fact_songplays=facts)
    ).collect()
    basis_by_song = {row["song_id"]: "sessions" for row in facts} | {
        "3-alone": "artist",
        "9-alone": "catalog",
    }
    assert to_multiset(
        (row.song_id, row.basis, row.place) for row in rows
    ) == to_multiset(
        (*song, rank) for song in basis_by_song.items() for rank in range(1, 11)
    )
    for suffix in ("", "-99", "3-alone"):
        assert (
            np.mean(
                [
                    row.song_id[0] == row.similar_song_id[0]
                    for row in rows
                    if row.song_id.endswith(suffix)
                ]
            )
            > 0.9
        )


def test_similar_songs_fall_back_to_catalog_without_transitions(spark, tmp_path):
    facts = [make_fact(n, user_id=n, song_id=f"S{n}") for n in range(3)]
    similar_df = similar_songs_learned(
        spark, write_tables(tmp_path, fact_songplays=facts)
    )
    assert to_multiset(similar_df, "song_id", "basis") == {
        (f"S{n}", "catalog"): 2 for n in range(3)
    }


def test_similar_songs_predict_next_play_for_held_out_users(spark, large_sample):
    plays_df = read_table(spark, large_sample, FACT_SONGPLAYS)
    recommendations = to_multiset(
        similar_songs(plays_df.filter("user_id % 5 != 0")), "song_id", "similar_song_id"
    )
    transitions = count_song_transitions(plays_df.filter("user_id % 5 = 0")).collect()
    random_hit_rate = 10 / len({song for song, _ in recommendations})
    assert (
        np.average(
            [row[:2] in recommendations for row in transitions],
            weights=[row[2] for row in transitions],
        )
        > 10 * random_hit_rate
    )


def test_similar_songs_are_distinct_and_sorted_on_edge_case_data(spark, awkward):
    rows_by_song = defaultdict(list)
    for row in sorted(similar_songs_learned(spark, awkward).collect()):
        rows_by_song[row.song_id].append(row)
    assert rows_by_song
    for song_id, rows in rows_by_song.items():
        assert len({row.similar_song_id for row in rows} - {song_id}) == len(rows) == 10
        assert all(
            1.0001 > prev.similarity >= curr.similarity for prev, curr in pairwise(rows)
        )


def test_lapse_auc_is_no_worse_than_active_days_baseline(spark, large_sample):
    query = f"""
        WITH {LOGGED_EVENTS_CTE}
        SELECT userid, count(DISTINCT moment::DATE) FILTER (moment < '2025-03-01') AS days, max(moment) < '2025-03-01'
        FROM logged WHERE userid IS NOT NULL AND moment >= '2025-02-01' AND moment < '2025-03-29'
        GROUP BY userid HAVING days > 0 ORDER BY userid
    """
    expected = run_sql(large_sample, query).fetchall()
    rows = sorted(predict_user_lapse(spark, large_sample).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    _, active_days, lapsed = map(np.array, zip(*expected))
    probabilities = np.array([row.lapse_probability for row in rows])

    def compute_auc(scores):
        return (np.sign(scores[lapsed, None] - scores[None, ~lapsed]).mean() + 1) / 2

    assert compute_auc(probabilities) >= compute_auc(-active_days) - 0.01
    assert abs(probabilities.mean() - lapsed.mean()) <= 0.15


def test_predicts_lapses_without_training_history(spark, tmp_path):
    events = [make_event(ts=ts(datetime(2025, 2, day))) for day in (1, 28)] + [
        make_event(userid=2, ts=ts(datetime(2025, 2, 9)))
    ]
    frequent_user, infrequent_user = sorted(
        predict_user_lapse(spark, write_tables(tmp_path, stg_events=events)).collect()
    )
    assert 0 < frequent_user.lapse_probability < infrequent_user.lapse_probability < 1


@pytest.mark.parametrize("name", ["large_sample", "awkward"])
def test_segments_converge_with_inertia_no_worse_than_daypart_baseline(
    spark, request, name
):
    location = request.getfixturevalue(name)
    hourly_plays = defaultdict(lambda: np.zeros(24))
    for user, hour in run_sql(
        location, "SELECT user_id, hour(start_time) FROM fact_songplays"
    ).fetchall():
        hourly_plays[user][hour] += 1
    users, plays, segments, distances = map(
        np.array, zip(*sorted(listener_segments(spark, location).collect()))
    )
    counts = np.array([hourly_plays[user] for user in sorted(hourly_plays)])
    profiles = counts / counts.sum(axis=1, keepdims=True)
    assert (
        list(users) == sorted(hourly_plays)
        and list(plays) == list(counts.sum(axis=1))
        and set(segments) <= {0, 1, 2, 3}
    )

    def get_squared_centroid_distances(labels):
        return {
            label: ((profiles - profiles[labels == label].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for label in set(labels)
        }

    segment_distances = get_squared_centroid_distances(segments)
    dayparts = counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert distances == pytest.approx(
        [segment_distances[segment][index] for index, segment in enumerate(segments)]
    )
    assert (
        np.mean(distances <= np.min(list(segment_distances.values()), axis=0) + 1e-12)
        >= 0.97
    )
    assert (
        distances.sum()
        <= sum(
            dists[dayparts == label].sum()
            for label, dists in get_squared_centroid_distances(dayparts).items()
        )
        + 1e-9
    )
