"""Predict each customer's repeat purchase probability.

The model is a logistic regression trained on snapshots at two earlier dates: one horizon before the
cutoff (the latest date with complete labels) and one year before it (to match seasonality). Sales on
or after the cutoff are used only for evaluation.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import SALES
from tillhouse.plans.layers import LoadedTables
from tillhouse.reports.sales import with_sale_date
from tillhouse.session import checkpoint

# Lookback windows for the visit count features.
LOOKBACK_DAYS = (90, 180, 360, 540)
YEAR_DAYS = 364


def score_customers(sales: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return the predicted `score` and actual `bought_again` label for each customer with a sale before `cutoff`."""
    day = F.col("day")
    visits = (
        with_sale_date(sales)
        .select("customer_id", F.datediff("sale_date", F.lit(cutoff)).alias("day"))
        .distinct()
    )

    def build_snapshot(as_of_day: int) -> Column:
        label = F.bool_or(day.between(as_of_day, as_of_day + horizon_days - 1))
        return F.struct(
            _visit_features(before=as_of_day).alias("habits"),
            label.alias("bought_again"),
        )

    history = F.array(
        *map(build_snapshot, sorted({-horizon_days, -max(horizon_days, YEAR_DAYS)}))
    )
    customers = checkpoint(
        visits.groupBy("customer_id").agg(
            build_snapshot(0).alias("now"), history.alias("earlier")
        )
    )
    train_df = _with_features(customers.select(F.inline("earlier"))).withColumn(
        "label", F.expr("double(bought_again)")
    )
    scoring_df = _with_features(customers.select("customer_id", "now.*"))

    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3, predictionCol="score"
        )
        predictions = regression.fit(train_df).transform(scoring_df)
    else:
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        predictions = scoring_df.withColumn(
            "score", F.lit((num_positives + 1) / (num_examples + 2))
        )
    return predictions.select("customer_id", "bought_again", "score")


def _with_features(df: DataFrame) -> DataFrame:
    return df.filter("habits IS NOT NULL").withColumn(
        "features", array_to_vector("habits")
    )


def _visit_features(before: int) -> Column:
    """Aggregate a customer's visit days before day `before` into features; null if there are none."""
    days_ago = F.when(F.col("day") < before, before - F.col("day"))
    num_visits = F.count(days_ago)
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    missed_visits = recency * (num_visits - 1) / (tenure - recency + 1)
    recent_visits = (F.count_if(days_ago <= days) for days in LOOKBACK_DAYS)
    return F.when(
        num_visits > 0,
        F.array(*map(F.log1p, (recency, tenure, missed_visits, *recent_visits))),
    )


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2023-07-01",
    horizon_days: int = 180,
) -> DataFrame:
    """Predict each customer's repeat purchase probability after the cutoff, alongside the actual outcome."""
    return score_customers(
        LoadedTables(spark, data_dir).gold(SALES),
        date.fromisoformat(cutoff),
        horizon_days,
    )
