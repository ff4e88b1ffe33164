"""Tests for the physical plan properties that let queries scale to large tables."""

import re
from datetime import date

import pytest

from playmart import Warehouse
from playmart.cli import QUERIES
from playmart.functions.epoch import date_pushdown_filter
from playmart.operators.near_match import match_within_one_edit
from playmart.plans import derive
from playmart.schemas import FACT_SONGPLAYS, STG_EVENTS
from playmart.sources.feeds import read_archived_feeds
from playmart.sources.storage import materialize


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] in ("quality", "reports")
    ],
)
def test_reports_and_audits_use_only_equi_joins_and_no_python_udfs(
    spark, awkward, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward))
    assert not re.search(
        r"\) (CartesianProduct|BroadcastNestedLoopJoin|\w*Python|\w*InArrow|\w*InPandas)",
        plan,
    )


def test_each_feed_is_parsed_once_without_shuffle(spark, awkward, at_scale, plan_of):
    plan = plan_of(read_archived_feeds(spark, awkward).where("verdict = 'accepted'"))
    assert plan.count("from_json(") == 2 and "Exchange" not in plan


def test_load_prunes_columns_and_pushes_down_filters(spark, awkward, plan_of):
    plan = plan_of(derive.user_rows(Warehouse(spark, awkward).read(STG_EVENTS)))
    assert "PushedFilters: [IsNotNull(userid)]" in plan
    assert (
        "struct<first_name:string,gender:string,last_name:string,level:string,userid:bigint>"
        in plan
    )


def test_date_range_is_pushed_down_to_fact_and_staging_scans(spark, awkward, plan_of):
    warehouse = Warehouse(spark, awkward)
    date_range = (date(2024, 10, 15), date(2024, 10, 16))
    facts_plan = plan_of(warehouse.table(FACT_SONGPLAYS).read_days([date_range]))
    events_plan = plan_of(
        warehouse.read(STG_EVENTS).where(date_pushdown_filter(*date_range))
    )
    assert (
        "GreaterThanOrEqual(stored_date,2024-10-15)" in facts_plan
        and "GreaterThanOrEqual(ts,1728950400000)" in events_plan
    )


def test_top_n_applies_partial_window_limit_before_shuffle(spark, awkward, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["top_songs_weekly"](spark, awkward)
    )


def test_fuzzy_match_keys_are_not_broadcast_despite_small_input_files(spark, plan_of):
    left_df, right_df = (
        materialize(spark.range(100).selectExpr(f"md5(string(id)) AS {name}"))
        for name in ("a", "b")
    )
    pairs_df = match_within_one_edit(left_df, right_df)
    assert "Broadcast" not in plan_of(pairs_df) and pairs_df.count() == 100
