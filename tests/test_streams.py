"""Test that streaming results are unaffected by batch boundaries, duplicate deliveries and crashes."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NUM_INPUT_BATCHES,
    Sql,
    split_into_batches,
    insert,
    read_input,
    write_input,
)
from tillhouse.definitions import sql_definition
from tillhouse.model.entities import CUSTOMER, SALES
from tillhouse.model.schemas import TASK_RUNS
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.alerts import stream_failure_alerts
from tillhouse.streaming.feed_lag import stream_hourly_feed_lag
from tillhouse.streaming.landing import land_changes, read_landed_between
from tillhouse.streaming.revenue import stream_daily_store_revenue
from tillhouse.streaming.signups import stream_signup_sales


@pytest.mark.parametrize("in_order", [True, False], ids=["in_order", "shuffled"])
@pytest.mark.parametrize(
    ("job", "tables", "time_column"),
    [
        (stream_failure_alerts, [TASK_RUNS], "scheduled_time"),
        (stream_hourly_feed_lag, [SALES.log], "batch_ts"),
        (stream_signup_sales, [CUSTOMER.log, SALES.log], "batch_ts"),
    ],
)
def test_stream_matches_sql_definition_despite_batching_and_crash(
    spark,
    awkward_dir,
    tmp_path,
    crash_before_commit,
    job,
    tables,
    time_column,
    in_order,
):
    warehouse_root = Warehouse(spark).root
    batches = {
        table: split_into_batches(read_input(awkward_dir, table), time_column, in_order)
        for table in tables
    }
    for batch_index in range(NUM_INPUT_BATCHES):
        for table in tables:
            write_input(tmp_path, table, batches[table][batch_index])
        if batch_index == 1:
            with crash_before_commit("/marts/"), pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                job(spark, str(tmp_path), warehouse_root)
        else:
            result_df = job(spark, str(tmp_path), warehouse_root)
    assert not result_df.isEmpty()
    Sql(awkward_dir).assert_equal(result_df, sql_definition(job.__name__))


def test_landing_deduplicates_identical_changes_and_reads_only_new_files(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark)
    for batch in split_into_batches(
        read_input(awkward_dir, SALES.log), "batch_ts", in_order=False
    ):
        write_input(tmp_path, SALES.log, batch)
        query = land_changes(warehouse, Inputs(spark, str(tmp_path)), SALES)
        assert query.lastProgress.numInputRows == len(batch)
    Sql(awkward_dir).assert_equal(
        warehouse.landed(SALES).read(), "SELECT DISTINCT * FROM store_sales_changes"
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    warehouse = Warehouse(spark)
    for day in (1, 2):
        file = write_input(tmp_path, SALES.log, [insert(day)])
        if day == 2:
            os.utime(file, (1, 1))
        land_changes(warehouse, Inputs(spark, str(tmp_path)), SALES)
    assert warehouse.landed(SALES).read().count() == 2


def test_read_landed_between_prunes_files_before_start_time(spark, tmp_path):
    warehouse = Warehouse(spark)
    for day in (1, 2, 3):
        write_input(tmp_path, SALES.log, [insert(day)])
        land_changes(warehouse, Inputs(spark, str(tmp_path)), SALES)
    result_dfs = [
        read_landed_between(warehouse.landed(SALES), datetime(2025, 1, day))
        for day in (1, 3, 4)
    ]
    assert [(len(df.inputFiles()), df.count()) for df in result_dfs] == [
        (3, 3),
        (1, 1),
        (0, 0),
    ]
