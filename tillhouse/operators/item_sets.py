"""Exact frequent itemset mining by pattern growth.

MLlib's FPGrowth serializes whole prefix trees between tasks and overflows the stack on baskets of a few hundred
items. This implementation grows itemsets by one item per iteration: count the candidate extensions, keep the
frequent ones, and regroup the baskets by prefix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import checkpoint, stage


def find_frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return `(items, basket_count)` for every itemset that occurs in at least `min_count` baskets.

    `basket_items` has one row per distinct `(basket, item)`. Item order within an itemset is unspecified.
    """
    basket_items = basket_items.select(
        F.array().cast("array<bigint>").alias("items"), "basket", "item"
    )
    itemset_dfs = []
    while True:
        counts = basket_items.groupBy("items", "item").agg(
            F.count("*").alias("basket_count")
        )
        frequent = stage(counts.filter(F.col("basket_count") >= min_count))
        itemset_dfs.append(
            frequent.selectExpr("array_append(items, item) AS items", "basket_count")
        )
        baskets = checkpoint(
            _collect_basket_items(
                lookup_join(basket_items, frequent, ["items", "item"], "inner")
            )
        )
        if baskets.isEmpty():
            return union_all(itemset_dfs)
        # These rows are not materialized: they are pipelined into a partial aggregation and a filtering join.
        basket_items = _extend_itemsets(baskets)


def _collect_basket_items(basket_items: DataFrame) -> DataFrame:
    """Collect each basket's remaining items by ascending support, so the most frequent have the fewest extensions.

    Infrequent items have already been pruned, which bounds the array size even if a basket contains every item.
    """
    by_support = F.sort_array(F.collect_list(F.struct("basket_count", "item")))
    return (
        basket_items.groupBy("items", "basket")
        .agg(by_support["item"].alias("held"))
        .filter(F.size("held") > 1)
    )


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Append each basket item to the `items` prefix, and emit every later item as a candidate `item`."""
    exploded = baskets.selectExpr("*", "posexplode(held) AS (position, head)")
    return exploded.selectExpr(
        "array_append(items, head) AS items",
        "basket",
        "explode(slice(held, position + 2, size(held))) AS item",
    )
