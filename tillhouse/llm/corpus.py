"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from enum import Enum
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName


class KeepPolicy(Enum):
    """Which document to keep from a group of duplicates."""

    SMALLEST_ID = "smallest"
    LARGEST_ID = "largest"

    def among(self, id_col: str) -> Column:
        """Return the aggregate expression that selects the id to keep."""
        return F.min(id_col) if self is KeepPolicy.SMALLEST_ID else F.max(id_col)

    def first(self, id_col: str) -> Column:
        """Return the sort expression that puts the id to keep first and nulls last."""
        return (
            F.asc_nulls_last(id_col)
            if self is KeepPolicy.SMALLEST_ID
            else F.desc_nulls_last(id_col)
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_hashed_texts(documents: DataFrame) -> DataFrame:
    """Select `(doc_id, text_hash, text)`. The hash distinguishes rows with duplicate or null ids."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return documents.select(
        doc_id, _text_hash().alias("text_hash"), text_or_empty().alias("text")
    )


def row_key(text_hash: ColumnOrName = "text_hash") -> Column:
    """Build a null-safe join key for `select_hashed_texts` rows. Structs match even when both ids are null."""
    # Use the same type on both sides: an implicit cast in the join would hide its partitioning from the next step.
    return (
        F.struct("doc_id", text_hash)
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("row_key")
    )


def filter_by_document_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `documents`, with all its columns, for each `(doc_id, text_hash)` in `keys_df`.

    The documents are shuffled once.
    """
    key = unique_column_name(documents, "row_key")
    keyed_docs = documents.withColumn(key, row_key(_text_hash()))
    return (
        keyed_docs.join(keys_df.select(row_key().alias(key)), key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is several times faster than `translate`."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    The optimizer may inline a named column into a lambda, which would re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())
