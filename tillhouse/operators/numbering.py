"""Gapless row numbering and row generation without moving a table into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.session import checkpoint

# Maximum number of rows generated from one shuffled row.
BLOCK_SIZE = 65_536


def running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], weights: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add each named weight's cumulative sum over the preceding rows, and also return the grand totals.

    Rows are range-partitioned by `order_by`, which should be unique, and summed within each partition.
    Only one subtotal per partition is collected to the driver, to compute the partition offsets.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sum_exprs = [F.sum(weight).alias(name) for name, weight in weights.items()]
    subtotals = {
        row["_range"]: row
        for row in partitioned_df.groupBy("_range").agg(*sum_exprs).collect()
    }
    partition_ids = range(max(subtotals, default=0) + 1)

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, totals = {}, {}
    for name, weight in weights.items():
        offsets = list(
            accumulate(
                (subtotals[p][name] if p in subtotals else 0 for p in partition_ids),
                initial=0,
            )
        )
        offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
        columns[name], totals[name] = (
            offset + F.sum(weight).over(running_window) - weight,
            offsets[-1],
        )
    return partitioned_df.withColumns(columns).drop("_range"), totals


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in the given order, and also return the row count."""
    numbered_df, totals = running_totals(df, order_by, {output_col: F.lit(1)})
    return numbered_df, totals[output_col]


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top `n` rows with a leading one-based `row_position`. Each task emits only its local top `n`."""
    # orderBy + limit produces a single sorted partition, so the generated IDs are consecutive from 0.
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order_by).limit(n).select(position.alias("row_position"), "*")


def repeat_rows(df: DataFrame, repeat_count: Column, index_col: str) -> DataFrame:
    """Repeat each row `repeat_count` times, numbering its copies from 0 in `index_col`.

    Large counts are split into blocks, which are repartitioned across the cluster before being exploded.
    """
    last_index = repeat_count.cast("bigint") - 1
    blocks_df = df.filter(repeat_count > 0).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), last_index, F.lit(BLOCK_SIZE)))
    )
    blocks_df = blocks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *blocks_df.columns
    )
    block_end = F.least(F.col("_block") + (BLOCK_SIZE - 1), last_index)
    return blocks_df.withColumn(
        index_col, F.explode(F.sequence("_block", block_end))
    ).drop("_block")
