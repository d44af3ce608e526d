"""Evaluate the models on held-out sales data."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import Sql, create_df
from tillhouse.learning.forecast import category_demand_forecast, forecast_demand
from tillhouse.learning.recommendations import (
    PRIOR_PURCHASES,
    item_recommendations,
    recommend,
)
from tillhouse.learning.repeat_purchase import repeat_purchase_scores, score_customers
from tillhouse.learning.segments import customer_segments
from tillhouse.model.entities import ITEM, SALES
from tillhouse.plans.layers import LoadedTables

MODELS = [
    customer_segments,
    repeat_purchase_scores,
    item_recommendations,
    category_demand_forecast,
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def test_segments_are_compact_and_converged(spark, folder):
    result = customer_segments(spark, folder)
    Sql(folder).assert_equal(
        result.drop("segment"),
        """
        SELECT
            customer_id, (max(max(sold_at::DATE)) OVER () - max(sold_at::DATE))::INTEGER AS recency_days,
            count(DISTINCT ticket_number) AS ticket_count, coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS paid_total
        FROM ${gold_fact_store_sales} WHERE sold_at IS NOT NULL GROUP BY customer_id
        """,
    )
    matrix = np.array(result.collect(), dtype=float)
    features, segments = np.log1p(matrix[:, 1:4].clip(0)), matrix[:, 4].astype(int)
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    distances = np.stack(
        [((features - features[segments == n].mean(0)) ** 2).sum(1) for n in range(5)],
        axis=1,
    )
    assert (
        distances[np.arange(len(features)), segments].sum() / (features**2).sum()
        <= 0.35
    )
    assert (distances.argmin(1) == segments).mean() >= 0.95


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, folder):
    result = repeat_purchase_scores(spark, folder)
    Sql(folder).assert_equal(
        result.drop("score"),
        """
        SELECT customer_id, bool_or(sold_at >= '2023-07-01' AND sold_at < DATE '2023-07-01' + 180) AS bought_again
        FROM ${gold_fact_store_sales} GROUP BY ALL HAVING min(sold_at) < '2023-07-01'
        """,
    )
    scores = pd.DataFrame(result.collect(), columns=result.columns)
    positive_count = scores.bought_again.sum()
    negative_count = (~scores.bought_again).sum()
    roc_auc = (
        scores.score.rank()[scores.bought_again].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert scores.score.between(0, 1).all()
    assert roc_auc >= 0.72
    assert scores.score.mean() == pytest.approx(scores.bought_again.mean(), abs=0.15)


def test_recommendation_hit_rate_is_at_least_best_seller_baseline(spark, folder):
    sql = Sql(folder).bind(item_recommendations(spark, folder))
    sql.rows("""
        CREATE TABLE bought AS
        SELECT customer_id, item_id, min(sold_at) < '2023-07-01' AS in_training
        FROM ${gold_fact_store_sales} WHERE sold_at IS NOT NULL GROUP BY ALL;
        CREATE TABLE known AS FROM bought WHERE in_training
    """)
    ranked_items = [
        item
        for (item,) in sql.rows(
            "SELECT item_id FROM known GROUP BY ALL ORDER BY count(*) DESC, item_id"
        )
    ]
    train, holdout = (
        {
            customer: set(items)
            for customer, items in sql.rows(
                f"SELECT customer_id, list(item_id) {from_clause} GROUP BY ALL"
            )
        }
        for from_clause in ("FROM known", "FROM bought WHERE NOT in_training")
    )
    recommendations = dict(
        sql.rows("SELECT customer_id, list(item_id) FROM result GROUP BY ALL")
    )
    assert recommendations.keys() == train.keys()

    hits = baseline_hits = 0
    for customer, items in recommendations.items():
        best_sellers = [
            item
            for item in ranked_items[: len(train[customer]) + 10]
            if item not in train[customer]
        ][:10]
        assert len(set(items) - train[customer]) == len(items) == len(best_sellers)
        hits += not holdout.get(customer, set()).isdisjoint(items)
        baseline_hits += not holdout.get(customer, set()).isdisjoint(best_sellers)
    assert hits >= baseline_hits


@pytest.mark.usefixtures("many_tasks")
def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(2)
    categories = {item: [None, "a", "b", "c"][item % 4] for item in range(40)}
    purchases = {
        (int(customer), int(item) % 40)
        for customer, item in zip(
            rng.zipf(1.3, 600) % 30, rng.zipf(1.2, 600), strict=True
        )
    }
    purchases |= {(99, item) for item in range(38)}
    item_counts = Counter(item for _, item in purchases)
    customer_counts = Counter(customer for customer, _ in purchases)
    category_counts = Counter(categories[item] for _, item in purchases)
    customer_category_counts = Counter(
        (customer, categories[item]) for customer, item in purchases
    )

    expected = []
    for customer, purchase_count in customer_counts.items():
        affinity = {
            category: customer_category_counts[customer, category] / count
            + PRIOR_PURCHASES / len(purchases)
            for category, count in category_counts.items()
        }
        candidates = (item for item in item_counts if (customer, item) not in purchases)
        scores = {
            item: item_counts[item]
            * affinity[categories[item]]
            / (purchase_count + PRIOR_PURCHASES)
            for item in candidates
        }
        top_items = sorted(
            scores.items(), key=lambda item_score: (-item_score[1], item_score[0])
        )[:5]
        expected += [
            (customer, rank, *item_score)
            for rank, item_score in enumerate(top_items, start=1)
        ]

    sales_df = create_df(
        spark, "customer_id bigint, item_id bigint", [*purchases, *purchases]
    )
    items_df = create_df(spark, "item_id bigint, category string", categories.items())
    assert sorted(recommend(sales_df, items_df, 5).collect()) == sorted(expected)


def test_forecast_outperforms_flat_baseline(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    result = category_demand_forecast(spark, input_dir)
    sql = Sql(input_dir)
    sql.assert_equal(
        result.drop("forecast_units"),
        """
        WITH daily AS (
            SELECT category, sold_at::DATE - DATE '2023-12-04' AS day, sum(quantity) AS units
            FROM ${categorized_sales} WHERE category IS NOT NULL GROUP BY ALL
        )
        SELECT
            category, DATE '2023-12-04' + ahead::INTEGER AS sale_date,
            sum(if(day = ahead, units, 0))::BIGINT AS actual_units,
            sum(if(day BETWEEN -28 AND -1, units, 0)) / 28 AS baseline_units
        FROM (SELECT *, unnest(range(28)) AS ahead FROM daily) GROUP BY ALL HAVING min(day) < 0
        """,
    )
    error_exprs = "sum(abs(forecast_units - actual_units)), sum(abs(baseline_units - actual_units))"
    min_forecast, error, baseline_error = sql.bind(result).row(
        f"SELECT min(forecast_units), {error_exprs} FROM result"
    )
    assert min_forecast >= 0 and error < 0.8 * baseline_error


def test_post_cutoff_sales_do_not_leak_into_scores_or_forecasts(spark, data_dir):
    loaded = LoadedTables(spark, data_dir)
    cutoff = date(2023, 7, 1)
    fact_df = loaded.gold(SALES)
    predictions = []
    for sales_df in (fact_df, fact_df.where(fact_df.sold_at.cast("date") < cutoff)):
        scores_df = score_customers(sales_df, cutoff, 180).select(
            "customer_id", "score"
        )
        forecasts_df = forecast_demand(
            sales_df, loaded.gold(ITEM), cutoff, 28
        ).selectExpr("(category, sale_date)", "forecast_units")
        predictions.append(dict(scores_df.collect() + forecasts_df.collect()))
    assert predictions[0] == pytest.approx(predictions[1])


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_small_and_empty_inputs(spark, awkward_dir, empty_dir, model):
    small_df = model(spark, awkward_dir)
    empty_df = model(spark, empty_dir)
    assert small_df.dtypes == empty_df.dtypes and empty_df.collect() == []
    predictions = [row[-1] for row in small_df.collect()]
    assert predictions and np.isfinite(predictions).all()
