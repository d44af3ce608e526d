from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import bag, create_df
from tillhouse.model.schemas import BIGINT, STRING, define_schema
from tillhouse.plans.backup import copy_table
from tillhouse.sources.layouts import key_range_layout
from tillhouse.sources.tables import Table, is_behind, read_unconsumed

NUMBERS = define_schema("numbers", id=BIGINT)
NAMES = define_schema("names", id=BIGINT, name=STRING)


@pytest.fixture
def open_table(spark, tmp_path):
    def make_table(name="table", schema=NUMBERS, key=()):
        return Table(spark, str(tmp_path / name), schema, key_range_layout("id"), key)

    return make_table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_upsert_replaces_all_rows_per_key_and_preserves_existing_files_and_snapshots(
    spark, open_table
):
    table = open_table(schema=NAMES, key=["id"])
    initial_rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")]
    table.replace(create_df(spark, NAMES, initial_rows))
    snapshot_df = table.read()

    table.upsert(
        create_df(spark, NAMES, [(1, "x"), (4, "y")]),
        create_df(spark, NUMBERS, [(1,), (2,), (None,)]),
    )
    table.append(create_df(spark, NAMES, [(2, "again"), (3, "twin")]))
    table.upsert(
        create_df(spark, NAMES, [(4, "z"), (4, "z")]),
        create_df(spark, NUMBERS, [(4,), (4,)]),
    )
    expected = Counter(
        [(1, "x"), (2, "again"), (3, "c"), (3, "twin"), (4, "z"), (4, "z")]
    )
    assert bag(open_table(schema=NAMES, key=["id"]).read()) == expected
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())

    compacted_df = spark.read.parquet(table.compact())
    assert (
        compacted_df.schema == NAMES.struct
        and bag(compacted_df) == bag(table.read()) == expected
    )
    assert bag(snapshot_df) == Counter(initial_rows)


def test_files_are_sorted_by_layout_column(spark, open_table):
    table = open_table()
    table.replace(spark.range(200).selectExpr("id * 37 % 200 * 1000 AS id"))
    for file in table.read().inputFiles():
        stored_ids = pq.read_table(file)["id"].to_pylist()
        assert stored_ids == sorted(stored_ids)


def test_empty_table_keeps_schema_and_empty_append_is_noop(spark, open_table):
    table = open_table()
    assert not table.exists() and table.read().isEmpty()
    table.replace(spark.range(0))
    table.append(spark.range(0))
    assert table.version == 1 and not any(Path(table.path, "_drafts").iterdir())
    assert spark.read.parquet(table.compact()).dtypes == [("id", "bigint")]


def test_failed_write_leaves_table_unchanged(spark, open_table):
    table = open_table(key=["id"])
    table.replace(spark.range(3), {"feed": 1})
    failing_df = table.read().selectExpr(
        "IF(id < 2, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(failing_df, table.read(), {"feed": 2})
    assert (ids(open_table().read()), open_table().marks) == ([0, 1, 2], {"feed": 1})


@pytest.mark.parametrize("limit", [0, 4, 10])
def test_replace_split_routes_rows_to_two_tables(spark, open_table, limit):
    low, high = open_table("low"), open_table("high")
    low.replace_split(
        spark.range(10).selectExpr("id", f"id < {limit} AS is_low"),
        "is_low",
        high,
        {"feed": 1},
    )
    assert (ids(low.read()), ids(high.read()), low.marks) == (
        list(range(limit)),
        list(range(limit, 10)),
        {"feed": 1},
    )


def test_consumer_reads_each_row_exactly_once_across_compactions(spark, open_table):
    feed = open_table("feed")
    consumer = open_table("consumer")
    for batch_index in range(3):
        feed.append(spark.range(batch_index + 1))
        feed.compact()
        assert is_behind(consumer, feed)
        consumer.append(*read_unconsumed(consumer, feed))
    assert not is_behind(consumer, feed)
    assert ids(consumer.read()) == [0, 0, 0, 1, 1, 2]


def test_up_to_date_consumer_does_not_reread_compacted_rows(spark, open_table):
    feed = open_table("feed")
    consumer = open_table("consumer")
    for _ in range(2):
        feed.append(spark.range(3))
    consumer.append(*read_unconsumed(consumer, feed))
    feed.compact()
    feed.append(spark.range(7, 8))
    unconsumed_df, _ = read_unconsumed(consumer, feed)
    assert (
        ids(unconsumed_df)
        == ids(spark.read.parquet(*unconsumed_df.inputFiles()))
        == [7]
    )


def test_directory_count_and_metadata_size_stay_bounded_over_many_appends(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(Table, "max_change_folders", 3)
    table = open_table()
    for batch_index in range(11):
        table.append(spark.range(batch_index, batch_index + 1), {"feed": batch_index})
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 4
    assert (ids(open_table().read()), open_table().version, open_table().marks) == (
        list(range(11)),
        11,
        {"feed": 10},
    )
    assert max(file.stat().st_size for file in Path(table.path).rglob("*.json")) < 100


def test_backup_is_self_contained_and_restore_is_idempotent(spark, open_table):
    live = open_table("live")
    backup = open_table("backup")
    df = spark.range(30).selectExpr("nullif(id % 20, 3) AS id")
    live.replace(df)
    with pytest.raises(FileNotFoundError):
        copy_table(backup, live)

    copy_table(live, backup)
    assert all(backup.path in file for file in backup.read().inputFiles())
    live.clear()
    for _ in range(2):
        copy_table(backup, live)
        assert bag(live.read()) == bag(backup.read()) == bag(df)
