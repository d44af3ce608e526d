"""Daily demand forecasting per item category over a multi-week horizon.

    forecast = recent level * weekday factor * seasonal factor

The seasonal factor compares demand in the same weeks of prior years with the quarter preceding them.
Both factors are shrunk toward the pooled estimate across all categories, more so for categories with few sales.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.totals import total
from tillhouse.model.entities import ITEM, SALES
from tillhouse.plans.layers import LoadedTables
from tillhouse.reports.sales import with_sale_date, with_category
from tillhouse.session import checkpoint

BASELINE_DAYS = 28
LEVEL_DAYS = 91
# Exactly 52 weeks, so that weekdays align in year-over-year comparisons.
YEAR_DAYS = 364
# Weight of the pooled prior, equivalent to this many units of a category's own sales.
PRIOR_UNITS = 20_000.0


def forecast_demand(
    fact_df: DataFrame, items_df: DataFrame, start: date, days: int
) -> DataFrame:
    """Forecast `days` days from `start` using only earlier sales, and include actual units and a flat baseline."""
    if not 0 < days <= YEAR_DAYS - LEVEL_DAYS:
        raise ValueError(
            f"The model reaches 1 to {YEAR_DAYS - LEVEL_DAYS} days ahead, not {days}."
        )
    day = F.col("day")
    sales_df = with_category(with_sale_date(fact_df), items_df).filter(
        "category IS NOT NULL"
    )
    sales_df = sales_df.withColumn("day", F.datediff("sale_date", F.lit(start))).filter(
        day < days
    )
    daily_df = checkpoint(
        sales_df.groupBy("category", "day").agg(total("quantity").alias("units"))
    )

    history_days = max(-(daily_df.agg(F.min(day)).first()[0] or 0), 1)
    level_days = min(LEVEL_DAYS, history_days)
    aggregates = _history_aggregates(history_days, level_days, days)
    pooled = daily_df.agg(*aggregates).first()

    def shrink_ratio(numerator: str, denominator: str, default: float) -> Column:
        prior = (
            pooled[numerator] / pooled[denominator] if pooled[denominator] else default
        )
        return (F.col(numerator) + PRIOR_UNITS * prior) / (
            F.col(denominator) + PRIOR_UNITS
        )

    seasonal_factor = (
        shrink_ratio("past_season", "past_level", days / level_days) * level_days / days
    )
    weekday_factor = F.get(
        F.array(
            *(7 * shrink_ratio(f"weekday_{n}", "all_weekdays", 1 / 7) for n in range(7))
        ),
        day % 7,
    )
    category_stats_df = daily_df.filter(day < 0).groupBy("category").agg(*aggregates)
    horizon_df = category_stats_df.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return horizon_df.join(
        daily_df.filter(day >= 0), ["category", "day"], "left"
    ).select(
        "category",
        F.date_add(F.lit(start), day).alias("sale_date"),
        F.coalesce("units", F.lit(0)).alias("actual_units"),
        (F.col("baseline") / BASELINE_DAYS).alias("baseline_units"),
        (F.col("level") / level_days * weekday_factor * seasonal_factor).alias(
            "forecast_units"
        ),
    )


def _history_aggregates(
    history_days: int, level_days: int, season_days: int
) -> list[Column]:
    """Build the sums of `units` the model needs. `day` is relative to the forecast start, so history is negative."""
    day = F.col("day")
    # Estimate seasonality only from years whose level window is fully covered by the history.
    years = (history_days - level_days) // YEAR_DAYS
    in_past_years = day.between(-years * YEAR_DAYS - level_days, -level_days - 1)
    day_of_year = F.pmod(day, F.lit(YEAR_DAYS))
    in_full_weeks = day.between(-(history_days // 7 * 7), -1)
    windows = {
        "level": day.between(-level_days, -1),
        "baseline": day.between(-BASELINE_DAYS, -1),
        "past_season": in_past_years & (day_of_year < season_days),
        "past_level": in_past_years & (day_of_year >= YEAR_DAYS - level_days),
        "all_weekdays": in_full_weeks,
        **{f"weekday_{n}": in_full_weeks & (day_of_year % 7 == n) for n in range(7)},
    }
    return [
        total(F.when(in_window, F.col("units"))).alias(name)
        for name, in_window in windows.items()
    ]


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: str = "2023-12-04", days: int = 28
) -> DataFrame:
    """Forecast daily units per item category from the start date, alongside actual units sold."""
    tables = LoadedTables(spark, data_dir)
    return forecast_demand(
        tables.gold(SALES), tables.gold(ITEM), date.fromisoformat(start), days
    )
