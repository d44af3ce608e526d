"""Check that results are unchanged when a task fails partway through, as on executor loss, and is retried."""

from itertools import islice

import pytest
from pyspark import TaskContext

from tests.support import bag
from tillhouse.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.shared_line_removal,
        queries.sequence_packing,
        queries.warc_round_trip,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.toxicity_scores,
    ],
)
def test_results_are_unchanged_after_task_retries(
    spark, data_dir, monkeypatch, tmp_path, query
):
    expected = bag(query(spark, data_dir))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow
    failure_marker = tmp_path / "failed"

    def map_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            if TaskContext.get().attemptNumber() == 0:
                yield from islice(func(batches), 1)
                failure_marker.touch()
                raise OSError("a failure that is made up for the test")
            yield from func(batches)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_failures)
    assert bag(query(spark, data_dir)) == expected
    assert failure_marker.exists()
