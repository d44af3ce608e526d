"""Key-based, Bernoulli and fixed-size sampling, and random key assignment from a table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import hash_fraction, uniform_int
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.session import checkpoint


def sample_by_key(df: DataFrame, key: str, percent: float, seed: int) -> DataFrame:
    """Return all rows for `percent` percent of the non-null keys, deterministically across runs and partitionings."""
    return df.filter(hash_fraction(key, seed) < _percent_to_fraction(percent))


def sample_percent(df: DataFrame, percent: float, seed: int | None = None) -> DataFrame:
    """Sample each row independently with a probability of `percent` percent."""
    return df.sample(fraction=_percent_to_fraction(percent), seed=seed)


def sample_exactly(
    df: DataFrame,
    sample_size: int,
    seed: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return a uniform random sample of exactly `sample_size` rows, or all rows if there are fewer.

    The sample consists of the rows with the lowest random values. Rows far above the expected
    threshold are filtered out during the scan, so little more than the sample itself is sorted.
    Pass `row_count` if the size of `df` is already known.
    """
    row_count = df.count() if row_count is None else row_count
    threshold = (sample_size + 8 * math.sqrt(sample_size) + 32) / max(row_count, 1)
    while True:
        # Checkpoint the random values before the shuffle so that a retried task cannot regenerate them.
        candidates_df = checkpoint(
            df.withColumn("_draw", F.rand(seed)).filter(F.col("_draw") < threshold)
        )
        ranked_df, candidate_count = add_row_numbers(candidates_df, ["_draw"], "_rank")
        if candidate_count >= sample_size or threshold >= 1:
            return ranked_df.filter(F.col("_rank") < sample_size).select(*df.columns)
        threshold *= 2


class KeyPool:
    """The distinct non-null values of a column, indexed so that a join can assign them to any number of rows."""

    def __init__(self, table: DataFrame, column: str):
        keys_df = table.select(F.col(column).alias("_key")).dropna().distinct()
        self._keys, self.size = add_row_numbers(keys_df, ["_key"], "_ordinal")

    def pick(
        self, df: DataFrame, output_col: str, row_id_col: str, seed: int
    ) -> DataFrame:
        """Add `output_col` with a uniformly sampled key for each row ID, or null if the pool is empty."""
        ordinal = uniform_int(0, max(self.size - 1, 0), row_id_col, seed, output_col)
        joined_df = df.withColumn("_ordinal", ordinal).join(
            self._keys, "_ordinal", "left"
        )
        return joined_df.withColumn(output_col, F.col("_key")).drop("_ordinal", "_key")


def _percent_to_fraction(percent: float) -> float:
    if not 0 <= percent <= 100:
        raise ValueError(f"A percentage lies between 0 and 100, not at {percent}.")
    return percent / 100
