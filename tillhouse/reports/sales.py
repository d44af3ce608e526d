"""Sales reports by calendar period, store and item. Lines are aggregated before window functions are applied."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.totals import money_total, total
from tillhouse.model.entities import ITEM, SALES
from tillhouse.model.schemas import MONEY_TOTAL
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.plans.layers import LoadedTables, fact_of
from tillhouse.session import checkpoint


def with_sale_date(fact: DataFrame) -> DataFrame:
    """Add `sale_date`, dropping rows with a null `sold_at`."""
    return fact.filter("sold_at IS NOT NULL").withColumn(
        "sale_date", F.col("sold_at").cast("date")
    )


def with_category(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add the item category, dropping rows for unknown items. Items with multiple categories use the minimum."""
    return lookup_join(
        df,
        items.groupBy("item_id").agg(F.min("category").alias("category")),
        ["item_id"],
        "inner",
    )


def calendar_rollup(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate sales by month and category, with monthly and yearly subtotals and a grand total."""
    group_cols = ("sale_year", "sale_month", "category")
    sums = [
        F.sum(name).alias(name)
        for name in ("lines", "quantity", "paid_amount", "coupon_amt")
    ]
    tickets = (
        with_category(fact, items)
        .withColumn("lines", F.lit(1))
        .groupBy("ticket_number", *group_cols)
        .agg(*sums)
    )

    # A distinct count in a rollup would shuffle every ticket once per level. Flagging each ticket's first row
    # at each level reduces the counts to sums. A ticket has at most one row per month and category.
    previous_period = F.lag(F.struct("sale_year", "sale_month")).over(
        Window.partitionBy("ticket_number").orderBy(*group_cols)
    )
    first_row_conditions = {
        "category": "true",
        "month": "previous IS DISTINCT FROM struct(sale_year, sale_month)",
        "year": "previous IS NULL OR previous.sale_year IS DISTINCT FROM sale_year",
        "total": "previous IS NULL",
    }
    ticket_counts = [
        F.expr(f"count(IF({condition}, ticket_number, NULL)) AS {level}_tickets")
        for level, condition in first_row_conditions.items()
    ]
    category_totals = (
        tickets.withColumn("previous", previous_period)
        .groupBy(*group_cols)
        .agg(*sums, *ticket_counts)
    )

    # A placeholder row with zero lines guarantees a grand total even if there are no sales.
    rollup = union_all(
        [category_totals, fact.sparkSession.sql("SELECT 0 AS lines")], pad=True
    ).rollup(*group_cols)
    level_index = F.bit_count(F.grouping_id())
    report = rollup.agg(
        F.get(F.lit(list(first_row_conditions)), level_index).alias("rollup_level"),
        F.sum("lines").alias("line_count"),
        F.get(
            F.array(*(total(f"{level}_tickets") for level in first_row_conditions)),
            level_index,
        ).alias("ticket_count"),
        total("quantity").alias("units"),
        _paid_total(),
        money_total("coupon_amt").alias("coupon_total"),
    )
    report = report.filter("line_count > 0 OR rollup_level = 'total'")
    return report.selectExpr("rollup_level", "* EXCEPT (rollup_level)")


def daily_trend(fact: DataFrame) -> DataFrame:
    """Compute daily revenue per store, with rolling 7-day and year-to-date totals and the revenue 52 weeks earlier."""
    daily_totals = (
        with_sale_date(fact)
        .groupBy("store_id", "sale_date")
        .agg(_ticket_count(), _paid_total())
    )
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date"))
    windows = {
        "paid_7_days": store_window.rangeBetween(-6, 0),
        "paid_year_to_date": Window.partitionBy(
            "store_id", F.year("sale_date")
        ).orderBy("sale_date"),
        "paid_year_ago": store_window.rangeBetween(-364, -364),
    }
    return daily_totals.withColumns(
        {
            name: F.sum("paid_total").over(window).cast(MONEY_TOTAL)
            for name, window in windows.items()
        }
    )


def hourly_traffic(fact: DataFrame) -> DataFrame:
    """Compute tickets, lines, revenue and share of the store's lines per store, weekday (Monday is 1) and hour."""
    weekday = (F.weekday("sale_date") + 1).alias("sale_weekday")
    measures = (_ticket_count(), F.count("*").alias("line_count"), _paid_total())
    hourly_totals = (
        with_sale_date(fact).groupBy("store_id", weekday, "sale_hour").agg(*measures)
    )
    store_line_count = F.sum("line_count").over(Window.partitionBy("store_id"))
    return hourly_totals.withColumn(
        "line_share", F.col("line_count") / store_line_count
    )


def best_sellers(fact: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """Return the top `count` items by revenue per year and category, with their share of the group's revenue."""
    item_totals = (
        with_sale_date(fact)
        .groupBy("sale_year", "item_id")
        .agg(total("quantity").alias("units"), _paid_total())
    )
    item_totals = checkpoint(with_category(item_totals, items))
    category_window = Window.partitionBy("sale_year", "category")

    # Filtering on rank alone lets each task keep only its local top rows before the shuffle. Category
    # totals are therefore aggregated separately and combined with the top items afterwards.
    rank = F.row_number().over(category_window.orderBy(F.desc("paid_total"), "item_id"))
    top_items = item_totals.withColumn("sales_rank", rank).filter(
        F.col("sales_rank") <= count
    )
    category_totals = item_totals.groupBy("sale_year", "category").agg(
        F.sum("paid_total").alias("group_paid")
    )
    share = F.try_divide(
        F.col("paid_total").cast("double"),
        F.max("group_paid").over(category_window).cast("double"),
    )
    ranked = top_items.unionByName(
        category_totals, allowMissingColumns=True
    ).withColumn("category_share", share)
    return ranked.filter("sales_rank IS NOT NULL").select(
        "sale_year",
        "category",
        "sales_rank",
        "item_id",
        "units",
        "paid_total",
        "category_share",
    )


def _ticket_count() -> Column:
    return F.count_distinct("ticket_number").alias("ticket_count")


def _paid_total() -> Column:
    return money_total("paid_amount").alias("paid_total")


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by year, month and item category, with subtotals and a grand total."""
    loaded = LoadedTables(spark, data_dir)
    return calendar_rollup(fact_of(loaded, unchecked=ITEM), loaded.gold(ITEM))


def store_daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per store, with rolling 7-day and year-to-date totals and the same weekday a year earlier."""
    return daily_trend(LoadedTables(spark, data_dir).gold(SALES))


def store_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's traffic by weekday and hour, for staff planning."""
    return hourly_traffic(LoadedTables(spark, data_dir).gold(SALES))


def top_items_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the best-selling items of each category and year."""
    loaded = LoadedTables(spark, data_dir)
    return best_sellers(loaded.gold(SALES), loaded.gold(ITEM), count)
