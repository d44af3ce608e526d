"""Test that operations on a few keys avoid full shuffles of large tables without changing the results."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import Sql, bag, create_df, insert, write_input
from tillhouse.model.entities import ITEM, SALES
from tillhouse.model.schemas import BIGINT, define_schema
from tillhouse.operators import joins
from tillhouse.operators.soft_delete import replay_soft_delete, deduplicate_changes
from tillhouse.plans.journal import unread_history
from tillhouse.plans.layers import LoadedTables, to_fact
from tillhouse.plans.legacy import build_legacy_tables
from tillhouse.plans.load import create_warehouse, load_warehouse
from tillhouse.plans.merges import merge_bronze, merge_fact_store_sales
from tillhouse.session import stage
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.layouts import key_range_layout
from tillhouse.sources.tables import Table, get_latest_offsets
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.refresh import Refresh, incremental_refresh

AMOUNTS = define_schema("amounts", id=BIGINT, amount=BIGINT)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles(plan):
    """Return a function that counts the shuffles in a DataFrame's plan that include a given column."""
    return lambda df, column: len(
        re.findall(rf"\) Exchange\nInput .*\b{column}#", plan(df))
    )


@pytest.fixture
def written(monkeypatch):
    """Return a function that lists the DataFrames written so far to paths containing a given substring."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda substring: [df for path, df in writes if substring in path]


@pytest.fixture
def large_tables(monkeypatch) -> None:
    monkeypatch.setattr(Table, "min_bytes_to_sift", 1, raising=False)


@pytest.mark.parametrize(
    ("words", "most"), [(1, 5000), (2**20, 510)], ids=["saturated", "roomy"]
)
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    df = spark.range(5000).selectExpr("nullif(id % 2500, 7) AS id")
    keys_df = spark.range(250).selectExpr("int(nullif(id, 7)) AS id")
    candidates, unmatched = map(bag, joins.split_by_bloom_filter(df, keys_df, ["id"]))
    assert (
        candidates + unmatched == bag(df) and not unmatched.keys() & bag(keys_df).keys()
    )
    assert 500 <= candidates.total() <= most


def test_large_table_is_bloom_filtered_before_shuffle(
    spark, tmp_path, configure, plan, large_tables
):
    table = Table(spark, str(tmp_path), AMOUNTS, key_range_layout("id"), ["id"])
    table.replace(
        create_df(spark, AMOUNTS, [(1, 1), (1, 1), (2, 2), (3, 3), (3, 3), (None, 4)])
    )
    keys_df = create_df(spark, "id bigint", [(1,), (2,), (None,)])
    table.upsert(create_df(spark, AMOUNTS, [(1, 5), (None, 6)]), keys_df)
    configure(NO_BROADCASTS)
    assert bag(table.read(keys_df)) == Counter([(1, 5), (None, 6)])
    assert bag(table.read()) == Counter([(1, 5), (None, 6), (3, 3), (3, 3)])
    for df in (table.read(), table.read(keys_df)):
        assert re.search(
            r"Exchange .*\n.*BroadcastHashJoin .*xxhash64.*LeftSemi", plan(df, "simple")
        )


def test_load_shuffles_keys_but_not_full_sales_rows(
    spark, awkward_dir, written, shuffles
):
    warehouse = Warehouse(spark)
    load_warehouse(warehouse, Inputs(spark, awkward_dir))
    assert [shuffles(df, "ss_net_paid") for df in written("/bronze/store_sales/")] == [
        0
    ]
    assert [
        shuffles(df, "paid_amount") for df in written("/gold/fact_store_sales/")
    ] == [0]
    Sql(awkward_dir).assert_equal(
        warehouse.gold(SALES).read(), "FROM ${gold_fact_store_sales}"
    )


def test_watch_returns_only_written_keys_until_compaction(
    spark, tmp_path, large_tables
):
    table = Table(spark, str(tmp_path), AMOUNTS, key_range_layout("id"), ["id"])
    initial_rows = [(1, 1), (2, 2), (3, 3), (None, 4)]
    table.replace(create_df(spark, AMOUNTS, initial_rows))
    watch = table.watch()
    assert [df.count() for df in watch()] == [0, 0]
    table.upsert(
        create_df(spark, AMOUNTS, [(1, 5)]),
        create_df(spark, "id bigint", [(1,), (None,)]),
    )
    table.append(create_df(spark, AMOUNTS, [(2, 2)]))
    assert list(map(bag, watch())) == [
        Counter([(1, 1), (2, 2), (None, 4)]),
        Counter([(1, 5), (2, 2), (2, 2)]),
    ]
    table.compact()
    assert list(map(bag, watch())) == [
        Counter(initial_rows),
        Counter([(1, 5), (2, 2), (2, 2), (3, 3)]),
    ]


def test_net_watch_returns_same_diff_with_single_scan_of_existing_files(
    spark, tmp_path, large_tables
):
    table = Table(spark, str(tmp_path), AMOUNTS, key_range_layout("id"), ["id"])

    def upsert_rows(*rows: tuple) -> None:
        table.upsert(create_df(spark, AMOUNTS, rows), create_df(spark, AMOUNTS, rows))

    table.replace(
        create_df(spark, AMOUNTS, [(1, 1), (2, 2), (2, 2), (3, 3), (None, 4)])
    )
    upsert_rows((1, 5))
    existing_files = set(table.read().inputFiles())
    full_watch = table.watch()
    net_watch = table.watch(net=True)

    def assert_diff(removed: list, added: list) -> None:
        for watch in (full_watch, net_watch):
            before, after = map(bag, watch())
            assert (before - after, after - before) == (
                Counter(removed),
                Counter(added),
            )

    assert_diff([], [])
    upsert_rows((2, 2), (None, 7))
    assert_diff([(2, 2), (None, 4)], [(None, 7)])
    upsert_rows((1, 6), (None, None), (None, None))
    table.append(create_df(spark, AMOUNTS, [(3, 3)]))
    expected_diff = [(1, 5), (2, 2), (None, 4)], [
        (1, 6),
        (3, 3),
        (None, None),
        (None, None),
    ]
    assert_diff(*expected_diff)
    assert [existing_files.isdisjoint(df.inputFiles()) for df in net_watch()] == [
        False,
        True,
    ]
    table.compact()
    assert_diff(*expected_diff)


def test_bronze_merge_writes_tombstones_only_for_existing_keys(spark):
    warehouse = Warehouse(spark)
    bronze = warehouse.bronze(SALES)
    lines = [{"ss_ticket_number": ticket, "ss_item_sk": 1} for ticket in (1, 2, 3)]
    bronze.replace(create_df(spark, SALES.bronze, lines[:2] * 2))
    change_log = [
        insert(day, **line, ss_quantity=7) for day, line in enumerate(lines[1:], 1)
    ]
    merge_bronze(warehouse, SALES, create_df(spark, SALES.log, change_log))
    assert bag(bronze.read().select("ss_ticket_number", "ss_quantity")) == {
        (1, None): 2,
        (2, 7): 2,
        (3, 7): 1,
    }
    assert bag(
        spark.read.parquet(f"{bronze.path}/1/changes")
        .filter("_removed")
        .select("ss_ticket_number")
    ) == {(2,): 1}


def test_processed_journal_entries_are_bloom_filtered_by_unread_keys(
    spark, configure, plan, large_tables
):
    warehouse = Warehouse(spark)
    journal = warehouse.journal(SALES)
    silver = warehouse.silver(SALES)
    entries = [
        insert(day, ticket_number=ticket, item_id=1)
        for day, ticket in enumerate((1, 2, 3, 1, 4), 1)
    ]
    journal.append(create_df(spark, SALES.journal, entries[:3]))
    silver.replace(SALES.silver.empty(spark), get_latest_offsets(journal))
    journal.append(create_df(spark, SALES.journal, entries[3:]))
    configure(NO_BROADCASTS)
    history_df = unread_history(warehouse, SALES, silver).entries
    assert bag(history_df.select("ticket_number", "is_unread")) == Counter(
        [(1, False), (1, True), (4, True)]
    )
    assert re.search(
        r"BroadcastHashJoin .*xxhash64.*LeftSemi", plan(history_df, "simple")
    )


def test_refresh_scans_existing_journal_once_for_append_and_once_for_replay(
    spark, tmp_path, written, large_tables
):
    warehouse = Warehouse(spark)
    create_warehouse(warehouse)
    refresh = Refresh(warehouse, Inputs(spark, str(tmp_path)))
    first_batch = [insert(day, i_item_sk=day, i_color="red") for day in (1, 2)]
    write_input(tmp_path, ITEM.log, first_batch)
    refresh.run()
    existing_files = set(warehouse.journal(ITEM).read().inputFiles())
    initial_write_count = len(written("/"))

    second_batch = [
        insert(3, i_item_sk=1, i_color=None),
        insert(4, i_item_sk=None),
        insert(5, i_item_sk=3, i_color=""),
    ]
    write_input(tmp_path, ITEM.log, first_batch + second_batch * 2)
    refresh.run()
    assert (
        sum(
            not existing_files.isdisjoint(df.inputFiles())
            for df in written("/")[initial_write_count:]
        )
        == 2
    )
    for table in (warehouse.silver(ITEM), warehouse.gold(ITEM)):
        assert bag(table.read().select("item_id", "color")) == Counter(
            [(1, None), (2, "red"), (3, "")]
        )


def test_fact_merge_computes_pending_lines_once(spark, awkward_dir, written, plan):
    warehouse = Warehouse(spark)
    fact_df = merge_fact_store_sales(spark, awkward_dir, warehouse.root)
    assert ["lists_store" in plan(df) for df in written("/waiting_lines/")] == [
        True,
        False,
    ]
    assert bag(fact_df) + bag(warehouse.waiting_lines().read()) == bag(
        to_fact(warehouse.silver(SALES).read())
    )


def test_replay_shuffles_changes_once_for_new_and_existing_keys(spark, configure, plan):
    warehouse = Warehouse(spark)
    journal = warehouse.journal(SALES)
    silver = warehouse.silver(SALES)
    lines = [
        {"ticket_number": ticket, "item_id": 1, "is_deleted": False}
        for ticket in (1, 2)
    ]
    silver.replace(create_df(spark, SALES.silver, lines[:1] * 2))
    journal.append(
        create_df(
            spark, SALES.journal, [insert(1, **line, quantity=7) for line in lines]
        )
    )
    configure({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"})
    replayed_df = replay_soft_delete(
        silver.read(), deduplicate_changes(journal.read(), SALES.key), SALES.key
    )
    assert bag(replayed_df.select("ticket_number", "quantity")) == {
        (1, 7): 2,
        (2, 7): 1,
    }
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning.*effective_ts",
                plan(replayed_df, "simple"),
            )
        )
        == 1
    )


def test_replay_reuses_shuffles_when_existing_rows_are_broadcast(
    spark, configure, plan
):
    line = {"item_id": 1, "is_deleted": False}
    existing_df = stage(
        create_df(
            spark,
            SALES.silver,
            [line | {"ticket_number": ticket} for ticket in (1, 1, None)],
        )
    )
    change_log = [
        insert(1, **line, ticket_number=ticket, quantity=7)
        for ticket in (1, 2, 2, None)
    ]
    changes_df = deduplicate_changes(
        stage(create_df(spark, SALES.journal, change_log)), SALES.key
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    replayed_df = replay_soft_delete(existing_df, changes_df, SALES.key)
    assert bag(replayed_df.select("ticket_number", "quantity")) == {
        (1, 7): 2,
        (2, 7): 1,
        (None, None): 1,
    }
    assert (
        len(re.findall(r"partial_max_by\(is_deleted", plan(replayed_df, "simple"))) == 1
    )


def test_fact_merge_loads_silver_sales_without_shuffle(
    spark, awkward_dir, written, shuffles
):
    merge_fact_store_sales(spark, awkward_dir)
    loaded_df, _merged_df = written("/silver/store_sales/")
    assert shuffles(loaded_df, "ss_net_paid") == shuffles(loaded_df, "paid_amount") == 0


def test_all_table_writes_use_zstd_compression(spark, tmp_path):
    full_table, low_table, high_table = (
        Table(spark, str(tmp_path / name), AMOUNTS, key_range_layout("id"))
        for name in ("all", "low", "high")
    )
    df = spark.range(4).selectExpr("id", "id AS amount", "id < 2 AS is_low")
    full_table.replace(df)
    full_table.append(df)
    low_table.replace_split(df, "is_low", high_table, {})
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_legacy_merges_skip_unchanged_tickets_with_bloom_filter(
    spark, awkward_dir, plan
):
    silver_df, _ = build_legacy_tables(LoadedTables(spark, awkward_dir), SALES)
    assert re.search(
        r"BroadcastHashJoin .*xxhash64.*LeftAnti", plan(silver_df, "simple")
    )
