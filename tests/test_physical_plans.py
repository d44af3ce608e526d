"""Check that physical plans use the optimizations needed to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.entities import ITEM, SALES
from tillhouse.model.schemas import BIGINT, define_schema
from tillhouse.operators.joins import flag_matching, matching, not_matching
from tillhouse.operators.merge import Update, merge_rows
from tillhouse.plans.layers import LoadedTables, RefreshedTables
from tillhouse.plans.load import load_fact, load_warehouse
from tillhouse.reports.lookups import newest_customers, ticket_lookup
from tillhouse.reports.sales import (
    best_sellers,
    sales_calendar_rollup,
    store_hourly_traffic,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.layouts import key_range_layout
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "join",
    [
        matching,
        not_matching,
        lambda df, keys_df, on: flag_matching(df, keys_df, on, "found"),
        lambda df, keys_df, on: merge_rows(
            df,
            keys_df.groupBy(*on).count(),
            on,
            [Update({"noise": "noise + source.count"})],
        ),
    ],
    ids=["matching", "not_matching", "flag_matching", "merge_rows"],
)
def test_skewed_join_key_is_split_across_tasks(spark, configure, plan, join):
    configure(
        {
            **NO_BROADCASTS,
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) + 0L AS noise"
    )
    keys_df = spark.range(0, 30_000, 2).select(F.col("id").alias("key"))
    aggregated_df = (
        join(skewed_df, keys_df, ["key"]).groupBy("key").agg(F.sum(F.hash("*")))
    )
    aggregated_df.collect()
    assert "skew=true" in plan(aggregated_df)


def test_reports_prune_columns_and_push_down_quality_filter(spark, data_dir, plan):
    plan_text = plan(store_hourly_traffic(spark, data_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(ss_.*)>", plan_text)
    assert len(re.findall(r"ss_\w+:", read_schema)) == 9
    assert "GreaterThan(ss_quantity,0)" in plan_text


def test_ticket_lookup_filter_is_pushed_down(spark, data_dir, plan):
    assert "EqualTo(ss_ticket_number,7)" in plan(
        ticket_lookup(spark, data_dir, ticket=7)
    )


@pytest.mark.parametrize("view", [LoadedTables, RefreshedTables])
def test_fact_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, data_dir, configure, plan, view
):
    configure(NO_BROADCASTS)
    assert not re.search(
        "Python|Cartesian|Broadcast|SinglePartition",
        plan(view(spark, data_dir).gold(SALES)),
    )


def test_top_n_limits_are_applied_before_shuffle(spark, data_dir, plan):
    loaded = LoadedTables(spark, data_dir)
    assert "TakeOrderedAndProject" in plan(newest_customers(spark, data_dir))
    ranked_df = best_sellers(loaded.gold(SALES), loaded.gold(ITEM), 10)
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan(ranked_df, "simple"))


def test_foreign_key_filter_is_pushed_through_star_joins(spark, data_dir, plan):
    assert "EqualTo(ss_customer_sk,7)" in plan(
        LoadedTables(spark, data_dir).gold(SALES).filter("customer_id = 7")
    )


def test_rollup_joins_item_dimension_once(spark, data_dir, plan):
    assert (
        plan(sales_calendar_rollup(spark, data_dir)).count(
            "ReadSchema: struct<i_item_sk"
        )
        == 1
    )


def test_fact_and_pending_rows_share_one_silver_scan(
    spark, awkward_dir, monkeypatch, plan
):
    warehouse, write_plans = Warehouse(spark), []
    load_warehouse(warehouse, Inputs(spark, awkward_dir))
    for method in ("replace", "replace_split", "append"):
        monkeypatch.setattr(
            Table, method, lambda table, df, *_: write_plans.append(plan(df))
        )
    load_fact(warehouse)
    assert [
        plan_text.count("ReadSchema: struct<ticket_number") for plan_text in write_plans
    ] == [1]


def test_key_lookup_after_large_upsert_shuffles_only_matching_rows(
    spark, tmp_path, configure, plan
):
    table = Table(
        spark,
        str(tmp_path),
        define_schema("numbers", id=BIGINT),
        key_range_layout("id"),
        ["id"],
    )
    table.replace(spark.range(50_000))
    table.upsert(spark.range(20_000), spark.range(30_000))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    plan_text = plan(table.read(spark.range(5)).filter("id < 5"), "simple")
    assert (
        re.search(r"Exchange .*\n.*BroadcastHashJoin .*LeftSemi", plan_text)
        and "LessThan(id,5)" in plan_text
    )
