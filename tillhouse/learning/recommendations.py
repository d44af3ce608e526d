"""Recommend items that each customer has not purchased yet.

The score estimates the probability that an item is the customer's next new purchase:

    P(category | customer) * P(item | category)

Category preferences come from the customer's own purchases, smoothed towards the global distribution.
An item's probability within its category is proportional to its number of distinct buyers.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_literal
from tillhouse.model.entities import ITEM, SALES
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_row_numbers, repeat_rows
from tillhouse.plans.layers import LoadedTables
from tillhouse.reports.sales import with_category
from tillhouse.session import checkpoint, stage

# Weight of the global prior, expressed as an equivalent number of the customer's own purchases.
PRIOR_PURCHASES = 4.0


def recommend(lines: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unpurchased items by score for each customer in `lines`.

    The result is exact without scoring every customer-item pair. Within a category, scores are proportional
    to popularity, and affinity is lowest for categories the customer never purchased from. Candidates can
    therefore be limited to the most popular unpurchased items in the customer's categories and overall.
    """
    purchases = with_category(lines.select("customer_id", "item_id").distinct(), items)
    # Wrap the join key in a struct to make it null-safe: uncategorized items form their own category.
    purchases = stage(purchases.withColumn("category", F.struct("category")))
    rankings, catalogue_size = _build_popularity_rankings(purchases)
    ranges = _get_candidate_ranges(purchases, rankings, catalogue_size, count)
    positions = repeat_rows(ranges, F.col("depth"), "offset").withColumn(
        "place", F.col("top") + F.col("offset")
    )
    candidates = positions.join(rankings.drop("category"), "place", "left").join(
        purchases, ["customer_id", "item_id"], "left_anti"
    )

    # If an item comes from both the global and the category ranking, the higher category score is the correct one.
    score = F.max(
        F.col("buyers") * F.col("affinity") / (F.col("in_all") + PRIOR_PURCHASES)
    )
    scored = candidates.groupBy("customer_id", "item_id").agg(score.alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "item_id")
    )
    return scored.select(
        "customer_id", rank.alias("item_rank"), "item_id", "score"
    ).filter(F.col("item_rank") <= count)


def _build_popularity_rankings(purchases: DataFrame) -> tuple[DataFrame, int]:
    """Return the global then per-category rankings, numbered consecutively by `place`, and the catalogue size."""
    popularity = checkpoint(
        purchases.groupBy("category", "item_id").agg(F.count("*").alias("buyers"))
    )
    entries = popularity.unionByName(
        popularity.drop("category"), allowMissingColumns=True
    )
    rankings, row_count = add_row_numbers(
        entries, [F.asc_nulls_first("category"), F.desc("buyers"), "item_id"], "place"
    )
    return stage(rankings), row_count // 2


def _get_candidate_ranges(
    purchases: DataFrame, rankings: DataFrame, catalogue_size: int, count: int
) -> DataFrame:
    """Return the start position (`top`), `affinity` and candidate count (`depth`) per customer and relevant ranking.

    The depth allows for filtering out every item in the ranking that the customer has already purchased.
    """
    categories = (
        rankings.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            F.min("place").alias("top"),
            F.count("*").alias("size"),
            F.sum("buyers").alias("purchases"),
        )
    )
    prior = PRIOR_PURCHASES / (categories.agg(F.sum("purchases")).first()[0] or 1)
    preferences = purchases.groupBy("customer_id", "category").agg(
        F.count("*").alias("in_category")
    )
    customers = preferences.groupBy("customer_id").agg(
        F.sum("in_category").alias("in_all")
    )

    by_category = lookup_join(
        lookup_join(preferences, customers, ["customer_id"]), categories, ["category"]
    ).select(
        "customer_id",
        "in_all",
        "top",
        (F.col("in_category") / F.col("purchases") + prior).alias("affinity"),
        F.least(F.col("in_category") + count, "size").alias("depth"),
    )
    depth = F.least(F.col("in_all") + count, F.lit(catalogue_size))
    return by_category.union(
        customers.select("customer_id", "in_all", F.lit(0), F.lit(prior), depth)
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01", count: int = 10
) -> DataFrame:
    """Recommend new items for each customer based on sales before the cutoff."""
    tables = LoadedTables(spark, data_dir)
    train_df = tables.gold(SALES).filter(
        F.col("sold_at") < timestamp_literal(datetime.fromisoformat(cutoff))
    )
    return recommend(train_df, tables.gold(ITEM), count)
