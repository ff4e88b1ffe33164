"""Tests that the CLI jobs write the expected texts, token ids and files, and can be chained."""

import pytest

from playmart.llm.__main__ import main
from playmart.llm.chat import decode_turns
from tests.llm.corpus import make_documents_df, replace_random_words, prose, table
from tests.llm.test_language import TRAINING_ROWS
from tests.llm.test_packing import ids_of
from tests.support.compare import to_multiset


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI job on a DataFrame or an earlier job's output and returns the output path."""

    def run_job(name, source, *options):
        if not isinstance(source, str):
            source.write.parquet(source := f"{tmp_path}/before_{name}")
        main([name, source, f"{tmp_path}/{name}", *options])
        return f"{tmp_path}/{name}"

    return run_job


def test_chained_jobs_deduplicate_shard_mix_and_pack(spark, run):
    texts = [
        prose(0, 200),
        prose(0, 200).upper(),
        prose(2, 200),
        replace_random_words(prose(2, 200), 0, 1),
    ]
    docs = make_documents_df(
        spark, [(n, text, "xx", "ab"[n // 2]) for n, text in enumerate(texts)]
    )
    deduplicated_path = run("drop_similar", run("drop_copies", docs))
    assert to_multiset(spark.read.parquet(deduplicated_path)) == to_multiset(
        docs.filter("doc_id IN (1, 2)")
    )
    assert to_multiset(
        spark.read.parquet(run("shard", deduplicated_path, "--shards", "2")), "shard"
    ) == to_multiset([(0,), (1,)])

    mixed_path = run("mix", deduplicated_path, "--weights", '{"b": 1}')
    assert to_multiset(spark.read.parquet(mixed_path), "doc_id") == {(2,): 2}
    lengths = [
        row.length
        for row in spark.read.parquet(
            run("pack", mixed_path, "--capacity", "64")
        ).collect()
    ]
    assert max(lengths) == 64 and sum(lengths) == 2 * (len(ids_of(texts[2])) + 1)


def test_remove_repeats_then_fingerprint(spark, run):
    cleaned_path = run(
        "remove_repeats",
        make_documents_df(spark, [(1, "a b c"), (2, "x a b c"), (3, "x")]),
        "--window",
        "3",
    )
    assert to_multiset(
        spark.read.parquet(cleaned_path), "doc_id", "text"
    ) == to_multiset([(1, "a b c"), (2, "x"), (3, "x")])
    fingerprints = dict(spark.read.parquet(run("fingerprint", cleaned_path)).collect())
    assert fingerprints[1] != fingerprints[2] == fingerprints[3]


def test_saved_model_filters_unseen_documents(spark, run):
    model_path = run("learn_languages", make_documents_df(spark, TRAINING_ROWS))
    docs = make_documents_df(spark, [(1, "kala"), (2, "qqq")])
    filtered_path = run(
        "keep_identified", docs, "--model", model_path, "--least-score", "0.6"
    )
    assert to_multiset(spark.read.parquet(filtered_path)) == to_multiset(
        docs.filter("doc_id = 1")
    )


def test_pages_round_trip_through_archives(spark, run):
    archives_path = run(
        "write_archives",
        table(spark, "page_id bigint, url string, html string", [(1, None, "<p>")]),
    )
    assert to_multiset(
        spark.read.parquet(run("read_archives", archives_path)), "page_id", "payload"
    ) == to_multiset([(1, b"<p>")])


def test_formatted_chats_can_be_decoded(spark, run):
    # The turn is synthetic test data.
    turns_df = table(
        spark,
        "conv_id bigint, turn int, role string, text string",
        [(1, 0, "assistant", "Hello")],
    )
    assert to_multiset(
        decode_turns(spark.read.parquet(run("format_chats", turns_df))), "learned"
    ) == {("Hello",): 1}


def test_rejects_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["shard", "from", "to"])
    assert "--shards" in capsys.readouterr().err
