from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import Sql, bag, insert, write_input
from tillhouse import commands
from tillhouse.definitions import sql_definition
from tillhouse.model.entities import CUSTOMER, SALES
from tillhouse.model.schemas import BIGINT, DATE_DIM, TIME_DIM, define_schema
from tillhouse.plans.erasure import (
    erase_customers,
    erase_deleted_customers,
    audit_personal_data,
)
from tillhouse.plans.load import bronze_store_sales
from tillhouse.plans.merges import merge_bronze_customer, scd2_dim_customer
from tillhouse.sources.layouts import key_range_layout
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse, WarehouseNotLoaded

# Synthetic PII for the deleted customer: first names and an address key.
NAMES = ("Ottilie", "Odalys", "Oswin")
ADDRESS = 987_654


@pytest.fixture
def inputs(tmp_path) -> Path:
    """Write inputs where customer 1 is renamed twice and deleted, and customer 2 is deleted and reinserted."""
    input_dir = tmp_path / "inputs"
    customers = [
        {"c_customer_sk": 1, "c_first_name": NAMES[0]},
        {"c_customer_sk": 2, "c_first_name": "Stays"},
    ]
    sales = [
        {
            "ss_ticket_number": 1,
            "ss_item_sk": 1,
            "ss_customer_sk": 1,
            "ss_addr_sk": ADDRESS,
        },
        {"ss_ticket_number": 2, "ss_item_sk": 1, "ss_customer_sk": 2, "ss_addr_sk": 5},
    ]
    changes = [
        insert(1, c_customer_sk=1, c_first_name=NAMES[1]),
        insert(2, c_customer_sk=1, c_first_name=NAMES[1]),
        insert(3, c_customer_sk=1, c_first_name=NAMES[2]),
        insert(4, c_customer_sk=1, c_first_name=NAMES[2], change_action="DELETE"),
        insert(5, c_customer_sk=2, change_action="DELETE"),
        insert(6, c_customer_sk=2, c_first_name="Stays"),
    ]
    tables = {
        CUSTOMER.source: customers,
        SALES.source: sales * 2,
        CUSTOMER.log: changes,
        DATE_DIM: [],
        TIME_DIM: [],
    }
    for schema, rows in tables.items():
        write_input(input_dir, schema, rows)
    return input_dir


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def list_data_files(root: str) -> set[Path]:
    return set(Path(root).rglob("part-*.parquet"))


def find_files_with_pii(root: str) -> set[Path]:
    def read_distinct_values(path: Path) -> set:
        return {
            value
            for row in pq.ParquetFile(path).read().to_pylist()
            for value in row.values()
        }

    return {
        path
        for path in list_data_files(root)
        if read_distinct_values(path) & {*NAMES, ADDRESS}
    }


def test_erasure_removes_pii_from_all_files_and_is_idempotent(spark, inputs, root):
    sql = Sql(inputs)
    sql.assert_equal(
        erase_deleted_customers(spark, str(inputs), root),
        sql_definition("erase_deleted_customers"),
    )
    assert not find_files_with_pii(root)
    sales_df = Warehouse(spark, root).bronze(SALES).read()
    assert bag(sales_df.select("ss_customer_sk", "ss_addr_sk")) == {
        (1, None): 2,
        (2, 5): 2,
    }

    existing_files = list_data_files(root)
    sql.assert_equal(
        erase_deleted_customers(spark, str(inputs), root),
        sql_definition("erase_deleted_customers"),
    )
    assert list_data_files(root) == existing_files


def test_reinserted_customer_keeps_scd2_periods_without_erased_values(
    spark, inputs, root
):
    erase_deleted_customers(spark, str(inputs), root)
    write_input(inputs, CUSTOMER.log, [insert(9, c_customer_sk=1, c_first_name="Back")])
    versions_df = scd2_dim_customer(spark, str(inputs), root)

    period_columns = ["customer_id", "from_dt", "to_dt", "current_flag"]
    Sql(inputs).assert_equal(
        versions_df.select(*period_columns),
        f"SELECT {', '.join(period_columns)} FROM ${{scd2_dim_customer}}",
    )
    reinserted_df = versions_df.filter("customer_id = 1").selectExpr(
        "first_name", "attribute_hash IS NULL"
    )
    assert bag(reinserted_df) == {(None, True): 3, ("Back", False): 1}
    assert not find_files_with_pii(root)


def test_interrupted_erasure_resumes_and_reports_copies_from_previous_runs(
    spark, inputs, root, crash_before_commit, capsys
):
    for job in (bronze_store_sales, merge_bronze_customer, scd2_dim_customer):
        job(spark, str(inputs), root)
    existing_files = list_data_files(root)
    audit_row_count = audit_personal_data(Warehouse(spark, root)).count()
    with crash_before_commit("dim_customer"), pytest.raises(OSError, match="power cut"):
        erase_customers(Warehouse(spark, root))
    assert audit_personal_data(Warehouse(spark, root)).count() == audit_row_count

    commands.erase(Warehouse(spark, root))
    reported_paths = capsys.readouterr().out.split()
    Sql(inputs).assert_equal(
        audit_personal_data(Warehouse(spark, root)),
        sql_definition("erase_deleted_customers"),
    )
    assert existing_files <= list_data_files(root)
    assert find_files_with_pii(root)
    assert all(
        any(map(path.is_relative_to, reported_paths))
        for path in find_files_with_pii(root)
    )


def test_erasure_raises_when_root_has_no_warehouse(spark, root):
    with pytest.raises(WarehouseNotLoaded):
        erase_customers(Warehouse(spark, root))


def test_generation_modified_by_another_writer_is_reported_but_not_deleted(spark, root):
    writer, other_writer = (
        Table(spark, root, define_schema("numbers", id=BIGINT), key_range_layout("id"))
        for _ in range(2)
    )
    writer.replace(spark.range(1))
    other_writer.append(spark.range(1, 2))
    writer.append(spark.range(2, 3))
    writer.compact()
    writer.rewrite(lambda df: df)

    assert writer.release_superseded() == [f"{root}/1"]
    assert {path.name for path in Path(root).glob("[0-9]")} == {"1", "3"}
    assert writer.read().count() == 3
