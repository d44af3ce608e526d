import shutil
from collections import Counter
from pathlib import Path

import pytest

from tests.replay import apply_legacy_dimension_merges, apply_legacy_sales_merges
from tests.support import bag, insert, read_input, collect_dicts, write_input
from tillhouse.model.entities import CUSTOMER, ENTITIES, SALES, STORE
from tillhouse.plans.layers import LoadedTables, RefreshedTables
from tillhouse.plans.legacy import (
    build_legacy_tables,
    migration_differences,
    run_legacy_refresh,
)
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["awkward", "ordinary"])
def folder(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def old_warehouse(spark, folder) -> Warehouse:
    warehouse = Warehouse(spark)
    assert run_legacy_refresh(spark, folder, warehouse.root).count() == 8
    return warehouse


@pytest.mark.parametrize(
    "entity", [CUSTOMER, STORE, SALES], ids=lambda entity: entity.name
)
def test_single_pass_matches_sequential_legacy_merges(
    spark, folder, old_warehouse, entity
):
    loaded = LoadedTables(spark, folder)
    change_log = read_input(folder, entity.log)
    silver_rows = collect_dicts(loaded.silver(entity))
    gold_rows = collect_dicts(loaded.gold(entity))
    if entity is SALES:
        apply_legacy_sales_merges(silver_rows, gold_rows, change_log)
    else:
        apply_legacy_dimension_merges(entity, silver_rows, gold_rows, change_log)

    for table, expected_rows in (
        (old_warehouse.silver(entity), silver_rows),
        (old_warehouse.gold(entity), gold_rows),
    ):
        assert bag(table.read()) == Counter(
            tuple(map(row.get, table.schema.columns)) for row in expected_rows
        )


def test_null_keys_always_insert_and_sales_with_null_item_merge_on_ticket(
    spark, empty_dir, tmp_path
):
    input_dir = Path(shutil.copytree(empty_dir, tmp_path / "inputs"))
    null_key_changes = [
        insert(day) | {"change_action": action}
        for day, action in enumerate(("INSERT", "UPDATE", "DELETE"), 1)
    ]
    write_input(input_dir, CUSTOMER.log, null_key_changes * 2)
    sales = [
        insert(4, ss_ticket_number=1, ss_item_sk=5, ss_quantity=1),
        insert(5, ss_ticket_number=1, ss_quantity=2),
    ]
    write_input(input_dir, SALES.log, null_key_changes + sales)

    silver_df, gold_df = build_legacy_tables(
        LoadedTables(spark, str(input_dir)), CUSTOMER
    )
    assert bag(silver_df.select("customer_id", "is_deleted")) == {(None, False): 2}
    assert bag(gold_df.selectExpr("day(from_dt)", "current_flag")) == {
        (1, True): 1,
        (2, True): 1,
    }
    for df in build_legacy_tables(LoadedTables(spark, str(input_dir)), SALES):
        assert bag(df.select("ticket_number", "item_id", "quantity")) == {
            (None, None, None): 2,
            (1, None, 2): 1,
        }


def test_migration_differences_match_row_level_comparison(spark, folder, old_warehouse):
    reported = {
        name: tuple(counts)
        for name, *counts in migration_differences(spark, folder).collect()
    }
    for entity in ENTITIES:
        gold_dfs = (
            old_warehouse.gold(entity).read(),
            RefreshedTables(spark, folder).gold(entity),
        )
        old, new = (bag(df.drop("attribute_hash")) for df in gold_dfs)
        assert reported[entity.gold.name] == (
            (old & new).total(),
            (old - new).total(),
            (new - old).total(),
        )
