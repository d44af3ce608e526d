"""Detect streaks of consecutive failures without sorting a task's entire history in one partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def failure_streaks(
    events_df: DataFrame,
    key: list[str],
    position: Column,
    chunk: Column,
    is_failure: Column,
) -> DataFrame:
    """Return one row per maximal failure streak of a key: `failures` and the positions `first`, `last` and `recovered`.

    `position` uniquely orders a key's events; `chunk` is a coarser version of it, such as the hour.
    A streak is identified by the success that ends it (`recovered`, null if the streak is ongoing).
    That success is first looked up within each chunk, and only each chunk's two boundary segments
    are then merged with those of adjacent chunks.
    """
    events_df = events_df.select(
        *key,
        position.alias("position"),
        chunk.alias("chunk"),
        is_failure.alias("failed")
    )
    failure_pos, success_pos = (
        F.when(F.col("failed") == outcome, F.col("position"))
        for outcome in (True, False)
    )
    chunk_window = Window.partitionBy(*key, "chunk")
    descending_window = chunk_window.orderBy(F.desc("position"))
    with_recovery_df = events_df.withColumns(
        {
            "recovered": F.min(success_pos).over(descending_window),
            "first_success": F.min(success_pos).over(chunk_window),
        }
    )
    inner_segment_id = F.when(
        F.col("recovered") > F.col("first_success"), F.col("recovered")
    )
    segments_df = (
        with_recovery_df.groupBy(
            *key, "chunk", "recovered", inner_segment_id.alias("inner_piece")
        )
        .agg(
            F.count(failure_pos).alias("failures"),
            F.min(failure_pos).alias("first"),
            F.max(failure_pos).alias("last"),
        )
        .filter("inner_piece IS NULL OR failures > 0")
    )
    cross_chunk_window = Window.partitionBy(*key, "inner_piece").orderBy(
        F.desc("chunk"), F.desc_nulls_first("recovered")
    )
    return (
        segments_df.withColumn("recovered", F.min("recovered").over(cross_chunk_window))
        .filter("failures > 0")
        .groupBy(*key, "recovered")
        .agg(
            F.sum("failures").alias("failures"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
