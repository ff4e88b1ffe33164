"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, chain, combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, floor, levenshtein, spark_partition_id

from playmart.operators import near_match
from playmart.operators.cooccurrence import find_frequent_pairs
from playmart.operators.graph import connected_components
from playmart.operators.neighbours import nearest_neighbours
from playmart.operators.sequence import (
    with_position_and_next,
    time_chunk,
    with_next_value,
    with_exclusive_prefix_sum,
)
from playmart.operators.sieve import apply_bloom_filter
from playmart.operators.skew import find_hot_keys, lookup_join, pruned_lookup_join
from playmart.sources.storage import materialize
from tests.support.compare import to_multiset
from tests.support.rows import make_df
from tests.support.sessions import configured


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, at_scale, how):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key", "id % 2 AS value"
    )
    lookup_df = make_df(
        spark,
        "key bigint, name string",
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (99, "e")],
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_identical_rows_across_partitions(spark, at_scale):
    df = spark.range(0, 48_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(df, spark.range(48_000).toDF("key"), ["key"])
    assert (
        max(to_multiset(joined_df.select(spark_partition_id())).values()) < 48_000 / 4
    )


def test_salt_bucket_count_scales_with_hot_key_frequency(spark):
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 10000 THEN -1 WHEN id < 10400 THEN -2 ELSE id END AS key"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "100"}):
        (hot_keys,) = find_hot_keys(df, ["key"])
    assert to_multiset(df.select(hot_keys.pieces_of_row())) == {
        (256,): 10_000,
        (8,): 400,
        (1,): 19_600,
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(1_000_000)
    keys_df = spark.range(0, 1_000_000, 5).selectExpr("int(id) AS id")
    counts_by_match = dict(
        apply_bloom_filter(df, keys_df, ["id"])
        .groupBy(col("id") % 5 == 0)
        .count()
        .collect()
    )
    assert counts_by_match[True] == 200_000 and counts_by_match.get(False, 0) < 800


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtering_large_lookup_preserves_join_result(spark, at_scale, how):
    df = make_df(spark, "key bigint, other int", [(3, 1), (3, 0), (None, 1), (-1, 1)])
    lookup_df = spark.range(100_000).selectExpr(
        "id div 4 AS key", "int(id % 2) AS other"
    )
    joined_df = lookup_join(
        df, lookup_df, ["key", "other"], how, origin=df.select("key")
    )
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, ["key", "other"], how)
    )


def test_key_skewed_on_both_sides_yields_only_requested_pairs(spark):
    df = make_df(
        spark,
        "key int, place int",
        [(key, position) for key in (0, 1) for position in range(500)],
    )
    lookup_df = make_df(
        spark, "key int, value int", [(1, 7), *((0, value) for value in range(500))]
    )
    requested_pairs_df = make_df(
        spark, "place int, value int", [(3, 7), (3, 7), (4, 8), (900, 8), (5, None)]
    )
    actual = to_multiset(
        pruned_lookup_join(df, lookup_df, requested_pairs_df), "key", "place", "value"
    )
    assert actual == to_multiset(
        [(0, 3, 7), (0, 4, 8), *((1, position, 7) for position in range(500))]
    )


@pytest.fixture(
    params=["floor(time / 7)", "CASE WHEN group = 2 THEN floor(time / 7) END", None]
)
def chunk(request, spark):
    return request.param and expr(request.param)


def test_position_and_next_continue_across_chunks(spark, chunk):
    rng = random.Random(0)
    groups = {
        group: sorted(rng.sample(range(-500, 500), size))
        for group, size in enumerate([1, 20, 300])
    }
    df = make_df(
        spark,
        "group int, time int",
        [(group, time) for group in groups for time in groups[group]],
    )
    assert to_multiset(
        with_position_and_next(df, ["group"], ["time"], chunk),
        "group",
        "time",
        "position",
        "next.time",
    ) == to_multiset(
        (group, time, position, next_time)
        for group, times in groups.items()
        for position, (time, next_time) in enumerate(zip(times, [*times[1:], None]), 1)
    )


def test_next_value_skips_ties(spark, chunk):
    times = random.Random(0).choices(range(-60, 60), k=150)
    df = make_df(
        spark,
        "group int, time bigint",
        [(group, time) for group in (1, 2) for time in times],
    )
    expected = [
        (time, min((later for later in times if later > time), default=None))
        for time in times
    ]
    assert to_multiset(
        with_next_value(df, ["group"], "time", chunk), "time", "next"
    ) == to_multiset(expected * 2)


def test_unskewed_groups_are_not_chunked(spark):
    assert (
        time_chunk(
            spark.range(30_000).selectExpr("id % 100 AS user", "id"),
            ["user"],
            col("id"),
        )
        is None
    )


def test_skewed_hour_is_split_into_ordered_chunks(spark, at_scale):
    df = spark.range(30_000).selectExpr(
        "0 AS user", "if(id % 3 = 0, -id * 100, (id - 15000) * 90000) AS millis"
    )
    chunk = time_chunk(df, ["user"], col("millis"))
    chunk_ids = [row[1] for row in sorted(df.select("millis", chunk).collect())]
    assert chunk_ids == sorted(chunk_ids) and max(Counter(chunk_ids).values()) < 100


@pytest.mark.parametrize("least", [1, 3])
def test_frequent_pairs_are_exact_with_large_baskets(spark, least):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [60, 55, 40, 20, 9, *rng.choices(range(1, 7), k=60)]
    ]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= least
    ]
    assert to_multiset(
        find_frequent_pairs(
            make_df(spark, "basket int, item int", rows * 2), least, block=8
        )
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_and_large_hubs(spark):
    chain = [
        (member, f"chain {link}")
        for member in range(200)
        for link in (member, member + 1)
    ]
    hub = [(member, "hub") for member in range(1000, 3000)]
    singletons = [(5000, None), (5001, None), (5002, "own")]
    components_df = connected_components(
        make_df(spark, "member int, link string", chain + hub + singletons)
    )
    assert to_multiset(components_df, "least_member", "size") == {
        (0, 200): 200,
        (1000, 2000): 2000,
        **{(m, 1): 1 for m, _ in singletons},
    }


def test_nearest_neighbours_has_high_recall_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(12_000, 16)).astype(np.float32)
    vectors[8000:] = vectors[8000]
    vectors[0] = 0
    result = nearest_neighbours(
        make_df(spark, "item int, vector array<float>", enumerate(vectors.tolist())), 10
    ).toArrow()
    item, neighbour, similarity = (
        result[name].to_numpy() for name in ("item", "neighbour", "similarity")
    )
    assert (np.bincount(item) == 10).all() and (item != neighbour).all()

    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9
    )
    assert np.allclose(
        similarity,
        (unit_vectors[item] * unit_vectors[neighbour]).sum(axis=1),
        atol=1e-5,
    )
    tenth_best = np.concatenate(
        [
            np.partition(batch @ unit_vectors.T, -11)[:, -11]
            for batch in np.array_split(unit_vectors, 12)
        ]
    )
    is_true_neighbour = similarity >= tenth_best[item] - 1e-5
    assert (
        is_true_neighbour[item < 8000].mean() > 0.9
        and is_true_neighbour[item >= 8000].all()
    )


def materialize_vectors(spark, id_column, vectors):
    return materialize(
        make_df(
            spark, f"{id_column} int, vector array<float>", enumerate(vectors.tolist())
        )
    )


@pytest.mark.parametrize("crowd", [1000, 10_000])
def test_nearest_neighbours_are_found_near_cluster_of_duplicate_vectors(spark, crowd):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    paired_vectors = (
        centre
        + 0.1 * rng.normal(size=(30, 16)).repeat(2, axis=0)
        + 0.01 * rng.normal(size=(60, 16))
    )
    vectors = np.vstack(
        [paired_vectors, rng.normal(size=(3000, 16)), np.tile(centre, (crowd, 1))]
    )
    neighbours_df = nearest_neighbours(
        materialize_vectors(spark, "item", vectors), 1, leaves=4, leaf_size=50
    )
    assert to_multiset(
        neighbours_df.filter("item < 60"), "item", "neighbour"
    ) == to_multiset((item, item ^ 1) for item in range(60))


def test_matches_within_one_edit_are_found_in_oversized_blocks(spark):
    infixes = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abé", repeat=size)
    ]
    texts = [
        ("x" * prefix_len + infix + "y" * suffix_len,)
        for infix in infixes
        for prefix_len, suffix_len in ((0, 0), (90, 0), (300, 333))
    ]
    left_df = make_df(spark, "played string", texts[::2])
    right_df = make_df(spark, "listed string", texts)
    expected_df = (
        left_df.crossJoin(right_df)
        .withColumn("distance", levenshtein("played", "listed", 1))
        .filter("distance >= 0")
    )
    assert to_multiset(
        near_match.match_within_one_edit(left_df, right_df)
    ) == to_multiset(expected_df)


def test_titles_with_long_common_prefix_yield_few_candidate_pairs(spark):
    title_expr = (
        "concat(repeat('Symphony ', 10), left(base64(unhex(md5(string(id)))), 6))"
    )
    left_df = spark.range(20_000).selectExpr(f"{title_expr} AS played")
    right_df = spark.range(19_995, 39_995).selectExpr(f"{title_expr} AS listed")
    assert 5 <= near_match.generate_candidate_pairs(left_df, right_df).count() < 1000


def test_exclusive_prefix_sum_continues_across_chunks(spark):
    rows = [
        (key, position, position % 5)
        for key in (1, None)
        for position in range(-20, 20)
    ]
    input_df = make_df(spark, "key int, place int, amount int", rows)
    result_df = with_exclusive_prefix_sum(
        input_df, "before", col("amount"), "key", ["place"], floor(col("place") / 7)
    )
    totals = list(accumulate((position % 5 for position in range(-20, 19)), initial=0))
    assert to_multiset(result_df) == to_multiset(
        (*row, total) for row, total in zip(rows, totals * 2)
    )
