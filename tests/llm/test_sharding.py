"""Tests that shards are contiguous key ranges of roughly equal size."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from playmart.llm.queries import document_shards
from playmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, table
from tests.support.compare import to_multiset
from tests.support.sessions import measure_shuffle_bytes


def shard_rows(spark, rows, num_shards):
    records_df = table(spark, "key bigint, id bigint, size bigint, slot string", rows)
    return assign_shards(records_df, num_shards, col("size"), col("key"), col("id"))


def assert_balanced(rows, num_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean_size = shard_sizes.total() / num_shards
    assert set(shard_sizes) <= set(range(num_shards))
    assert max(
        abs(shard_sizes[shard] - mean_size) for shard in range(num_shards)
    ) <= max(0.005 * mean_size, *(row.size for row in rows))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return max(abs(size / mean_size - 1) for size in shard_sizes.values())


def test_shards_preserve_key_order_and_split_only_oversized_keys(spark, at_scale):
    rng = random.Random(1)
    keys = [
        7 if n % 3 == 0 else int(rng.lognormvariate(5, 3)) * rng.choice([-1, 1]) * 1000
        for n in range(30_000)
    ]
    rows = [
        (key + n % 997 * (key != 7), n, rng.randint(1, 50))
        for n, key in enumerate(keys)
    ]
    assignments = shard_rows(spark, rows, 12).orderBy("shard", "slot").collect()
    assert_balanced(assignments, 12)
    assert [row[:3] for row in assignments] == sorted(rows)
    shard_count_by_key = Counter(
        key for key, _ in {(row.key, row.shard) for row in assignments}
    )
    assert [
        key for key, num_shards in shard_count_by_key.items() if num_shards > 1
    ] == [7]


def test_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (2**63 - 1, 1, 0),
        (-(2**63), 2, 10**12),
        *[(5, 5, 5)] * 40,
        (6, None, -3),
    ]
    assignments = shard_rows(spark, rows, 100).collect()
    assert to_multiset(row[:3] for row in assignments) == to_multiset(rows) and len(
        {(row.shard, row.slot) for row in assignments}
    ) == len(rows)
    assert (
        all(0 <= row.shard < 100 for row in assignments)
        and len({row.shard for row in assignments if row.key == 5}) == 1
    )
    assert shard_rows(spark, [], 3).isEmpty()


def test_sharding_is_independent_of_input_partitioning(spark, sample, tmp_path):
    assignments = document_shards(spark, sample).collect()
    assert assert_balanced(assignments, 40) < 0.15
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
    spark.read.parquet(f"{sample}/documents.parquet").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(document_shards(spark, str(tmp_path))) == to_multiset(
        assignments
    )


def test_edge_case_texts_are_measured_in_bytes(spark, tmp_path):
    make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 16)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert to_multiset(
        document_shards(spark, str(tmp_path)), "doc_id", "size"
    ) == to_multiset(expected_sizes)


def test_multiple_tasks_write_a_shard_in_slot_order(spark, at_scale, tmp_path):
    write_shards(
        shard_rows(spark, [(-n, n, 10) for n in range(90)], 3), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_rows = [
        (file.parent.name, n)
        for file in files
        for n in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert len(files) > 3 and written_rows == [
        (f"shard={position // 30}", 89 - position) for position in range(90)
    ]


def test_repartitioned_records_are_written_in_slot_order(spark, at_scale, tmp_path):
    write_shards(
        shard_rows(spark, [(n, n, 10) for n in range(90)], 3).repartition(5),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["id"].to_pylist()
    ] == list(range(90))


def test_sharding_shuffles_texts_only_once(spark, tmp_path):
    # Use random texts so that shuffle compression does not shrink them.
    texts = [random.Random(n).randbytes(2000).hex() for n in range(500)]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert measure_shuffle_bytes(
        spark, lambda: document_shards(spark, str(tmp_path))
    ) < 1.5 * sum(map(len, texts))
