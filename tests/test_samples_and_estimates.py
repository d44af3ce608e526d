import math

import pytest

from tests.support import Sql
from tillhouse.audits.profiles import approx_hot_keys, approx_sales_column_profile
from tillhouse.model.schemas import SRC_STORE_SALES
from tillhouse.operators.sampling import sample_by_key, sample_exactly
from tillhouse.reports.estimates import (
    QUANTILES,
    approx_active_customers,
    approx_ticket_value_quantiles,
)
from tillhouse.reports.samples import sample_n_customers, sample_sales_lines


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root, awkward_dir, empty_dir) -> str:
    return {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def is_within_sampling_error(count: int, expected: float) -> bool:
    return abs(count - expected) <= 5 * math.sqrt(expected) + 1


def test_sample_by_key_ignores_partitioning_and_grows_with_percentage(spark):
    df = spark.range(5000)
    small_sample, repartitioned_sample, large_sample = (
        {row.id for row in sample_by_key(input_df, "id", percent, seed=25).collect()}
        for input_df, percent in ((df, 3), (df.repartition(7), 3), (df, 10))
    )
    assert small_sample == repartitioned_sample < large_sample
    with pytest.raises(ValueError, match="between 0 and 100"):
        sample_by_key(df, "id", 101, seed=25)


@pytest.mark.usefixtures("many_tasks")
def test_sample_exactly_treats_duplicates_as_separate_rows(spark):
    df = spark.range(30_000).selectExpr("IF(id < 10000, NULL, id) AS id")
    sampled_ids = [row.id for row in sample_exactly(df, 900, seed=1).collect()]
    assert len(sampled_ids) == 900 and is_within_sampling_error(
        sampled_ids.count(None), 300
    )
    assert is_within_sampling_error(
        len({value for value in sampled_ids if value and value >= 20_000}), 300
    )
    assert sample_exactly(spark.range(5), 9).count() == 5


def test_customer_sample_is_three_percent_of_rows(spark, folder):
    sql = Sql(folder).bind(sample_n_customers(spark, folder))
    assert sql.value("SELECT count(*) FROM result") == sql.value(
        "SELECT (3 * count(*) + 99) // 100 FROM src_customer"
    )
    assert sql.rows("FROM result EXCEPT ALL FROM src_customer") == []


def test_sales_sample_is_one_percent_of_each_year(spark, folder):
    sql = Sql(folder).bind(sample_sales_lines(spark, folder))
    assert sql.rows("FROM result EXCEPT ALL FROM ${bronze_store_sales}") == []
    sample_counts = dict(
        sql.rows("SELECT year(ss_sold_date), count(*) FROM result GROUP BY ALL")
    )
    for year, line_count in sql.rows(
        "SELECT year(ss_sold_date), count(*) FROM ${bronze_store_sales} GROUP BY ALL"
    ):
        assert is_within_sampling_error(sample_counts.get(year, 0), line_count / 100)


def test_approx_active_customers_is_within_tolerance_at_every_grouping_level(
    spark, folder
):
    estimates = {
        tuple(row[:3]): row[3:]
        for row in approx_active_customers(spark, folder).collect()
    }
    exact_counts = Sql(folder).rows("""
        SELECT
            ['store_year', 'store', 'year', 'total'][grouping(store_id, sale_year) + 1], store_id, sale_year,
            count(*), count(DISTINCT customer_id)
        FROM ${gold_fact_store_sales} WHERE sold_at IS NOT NULL GROUP BY CUBE (store_id, sale_year) HAVING count(*) > 0
    """)
    assert len(estimates) == len(exact_counts)
    for *group_key, line_count, customer_count in exact_counts:
        assert estimates[tuple(group_key)] == (
            line_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_ticket_quantile_rank_error_is_within_half_percent(spark, folder):
    store_amounts = Sql(folder).rows("""
        SELECT store_id, list(paid ORDER BY paid)
        FROM (
            SELECT store_id, ticket_number, coalesce(sum(paid_amount), 0) AS paid
            FROM ${gold_fact_store_sales} WHERE ticket_number IS NOT NULL GROUP BY ALL
        )
        GROUP BY ALL ORDER BY ALL
    """)
    for row, (store_id, amounts) in zip(
        sorted(approx_ticket_value_quantiles(spark, folder).collect()),
        store_amounts,
        strict=True,
    ):
        count = len(amounts)
        assert (row.store_id, row.ticket_count) == (store_id, count)
        for column, quantile in QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                amounts[max(min_rank, 1) - 1]
                <= row[column]
                <= amounts[min(max_rank, count) - 1]
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    sql = Sql(folder)
    line_count = sql.value("SELECT count(*) FROM src_store_sales")
    unpivot_query = "UNPIVOT src_store_sales ON ss_customer_sk, ss_item_sk, ss_store_sk"
    exact_counts = dict(
        sql.rows(f"SELECT (name, value), count(*) FROM ({unpivot_query}) GROUP BY ALL")
    )
    estimates = {
        (column, key): count
        for column, key, count in approx_hot_keys(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * line_count
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * line_count >= abs(estimate - exact_counts[key])
        )


def test_column_profile_is_exact_except_for_distinct_counts(spark, folder):
    sql = Sql(folder)
    profile = {
        column: tuple(stats)
        for column, *stats in approx_sales_column_profile(spark, folder).collect()
    }
    assert set(profile) == set(SRC_STORE_SALES.columns)
    for column, stats in profile.items():
        agg_exprs = f"count(*), count(*) - count({column}), min({column}), max({column}), count(DISTINCT {column})"
        *exact_stats, distinct_count = sql.row(
            f"SELECT {agg_exprs} FROM src_store_sales"
        )
        assert stats == (*exact_stats, pytest.approx(distinct_count, rel=0.05))
