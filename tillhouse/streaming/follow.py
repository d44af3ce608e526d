"""Helpers for running `foreachBatch` streaming queries, either once or on a recurring trigger."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.1


def start_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch` and checkpoints to `checkpoint_dir`.

    Without `trigger_interval`, this blocks until all available input has been processed. With an interval
    such as '1 minute', it returns immediately and the query keeps running. A failed batch is
    replayed on restart, so `process_batch` must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_cached_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def get_batch_id(spark: SparkSession) -> str | None:
    """Return `<query id>/<batch id>` inside a batch handler, otherwise None. Only a replayed batch reuses an ID."""
    ids = [
        spark.sparkContext.getLocalProperty(name)
        for name in ("sql.streaming.queryId", "streaming.sql.batchId")
    ]
    return "/".join(ids) if all(ids) else None


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for the in-flight batch to finish, then stop the query. On restart, it resumes from its checkpoint."""
    initial_timestamp = _last_progress_timestamp(query)
    while (
        query.isActive
        and _last_progress_timestamp(query) == initial_timestamp
        and not query.status["message"].startswith("Waiting")
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()
    query.awaitTermination()


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None
