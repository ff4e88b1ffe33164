"""Tests that duplicate and null IDs cause no join explosion, and that texts with unique IDs are not shuffled."""

from playmart.llm.frames import deduplicate_by_id, exclude_documents
from playmart.llm.jaccard import find_near_duplicates
from playmart.llm.substrings import remove_repeats
from tests.llm.corpus import make_documents_df, replace_random_words, prose, table
from tests.support.compare import to_multiset

REPEATS = 30_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_excluding_few_documents_avoids_shuffle(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b"), (None, "c"), (None, "c")])
    filtered_df = exclude_documents(docs_df, docs_df.filter("doc_id = 1"))
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert to_multiset(filtered_df) == to_multiset(docs_df.filter("text != 'a'"))


def test_exclude_documents_preserves_column_order(spark, at_scale):
    docs_df = table(
        spark, "text string, doc_id int", [("a", 1), ("b", 2), ("b", 2), ("c", None)]
    )
    filtered_df = exclude_documents(docs_df, docs_df.filter("doc_id = 1"))
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df, "text", "doc_id"
    ) == to_multiset([("b", 2), ("c", None)])


def test_deduplicate_by_id_selects_min_text_before_shuffle(spark):
    deduplicated_df = deduplicate_by_id(
        make_documents_df(spark, [(1, "b"), (1, "a"), (1, "a"), (2, "c"), (None, "d")])
    )
    assert "Partial" in get_executed_plan(deduplicated_df)
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(1, "a"), (2, "c")]
    )


def test_heavily_duplicated_rows_do_not_cause_join_explosion(spark, at_scale):
    docs_df = make_documents_df(
        spark,
        [(1, prose(0, 100)), (2, replace_random_words(prose(0, 100), 0, 1))] * REPEATS,
    )
    assert to_multiset(find_near_duplicates(docs_df), "doc_id", "component_id") == {
        (1, 1): REPEATS,
        (2, 1): REPEATS,
    }
    assert to_multiset(remove_repeats(docs_df).select("doc_id", "n_removed")) == {
        (1, 0): REPEATS,
        (2, 99): REPEATS,
    }


def test_remove_repeats_searches_only_min_text_per_id(spark):
    cleaned_df = remove_repeats(
        make_documents_df(spark, [(1, "a b"), (1, "y z"), (2, "a b y z")]), window=2
    )
    assert to_multiset(cleaned_df, "doc_id", "text") == to_multiset(
        [(1, "a b"), (1, "y z"), (2, "y z")]
    )
