"""Clustering and sort order for table files. The same layout applies regardless of table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

_KEYS_PER_RANGE = 10_000


@dataclass(frozen=True)
class Layout:
    """A file layout that clusters rows by the SQL expression `run` and sorts them by `column`.

    Filters on the column can then skip most of the table using Parquet statistics. Spark determines file sizes.
    """

    column: str
    run: str

    def cluster(self, df: DataFrame) -> DataFrame:
        """Cluster rows by `run`. Unlike a repartition, a rebalance splits skewed partitions across tasks."""
        return (
            df.selectExpr("*", f"{self.run} AS _run")
            .hint("rebalance", "_run")
            .drop("_run")
        )


def key_range_layout(column: str) -> Layout:
    """Cluster by key range. Ticket and customer keys are sequential, so new rows stay separate from old ones."""
    return Layout(column, f"{column} div {_KEYS_PER_RANGE}")


def days(column: str) -> Layout:
    return Layout(column, f"date({column})")
