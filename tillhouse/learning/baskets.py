"""Market basket analysis: items that are frequently bought together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import SALES
from tillhouse.operators.item_sets import find_frequent_itemsets
from tillhouse.plans.layers import LoadedTables
from tillhouse.session import checkpoint

# An itemset is frequent if it meets both the minimum ticket count and the minimum support (share of all tickets).
MIN_TICKETS = 10
MIN_SUPPORT = Fraction(1, 5000)


def bought_together(
    fact: DataFrame, min_tickets: int = MIN_TICKETS, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return all frequent itemsets of two or more items, with no size limit, and their ticket count and support."""
    basket_items_df = checkpoint(
        fact.selectExpr("ticket_number AS basket", "item_id AS item")
        .dropna()
        .distinct()
    )
    total_tickets = basket_items_df.select("basket").distinct().count()
    itemsets_df = find_frequent_itemsets(
        basket_items_df, max(min_tickets, math.ceil(total_tickets * min_support))
    )
    return itemsets_df.filter(F.size("items") >= 2).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.size("items").alias("set_size"),
        F.col("basket_count").alias("ticket_count"),
        (F.col("basket_count") / max(total_tickets, 1)).alias("support"),
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of items that are frequently bought together on the same ticket."""
    return bought_together(LoadedTables(spark, data_dir).gold(SALES))
