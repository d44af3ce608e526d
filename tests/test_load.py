import math
import shutil
from pathlib import Path

import pytest

from tests.support import Sql, bag, create_df, write_input
from tillhouse.audits.extracts import conform_declared_schema, split_by_length_validity
from tillhouse.model.entities import CUSTOMER, ENTITIES, SALES
from tillhouse.model.schemas import INT, SRC_STORE, define_schema
from tillhouse.plans.load import create_warehouse, full_load, full_load_sampled
from tillhouse.sources.inputs import SchemaMismatch
from tillhouse.sources.warehouse import Warehouse


def test_second_full_load_overwrites_all_twelve_tables(spark, awkward_dir, data_root):
    warehouse = Warehouse(spark)
    full_load(spark, str(data_root / "sf0.001"), warehouse.root)
    full_load(spark, awkward_dir, warehouse.root)
    for layer, tables in warehouse.layers().items():
        for table in tables:
            Sql(awkward_dir).assert_equal(
                table.read(), f"FROM ${{{layer}_{table.schema.name}}}"
            )


def test_sampled_load_is_consistent(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    warehouse = Warehouse(spark)
    counts = {
        (layer, name): count
        for layer, name, count in full_load_sampled(
            spark, input_dir, warehouse.root
        ).collect()
    }
    sql = Sql(input_dir)
    sql.assert_equal(
        warehouse.bronze(CUSTOMER).read(), "FROM ${sample_customer_cohort}"
    )

    cohort_sales_sql = "FROM ${bronze_store_sales} SEMI JOIN ${sample_customer_cohort} ON c_customer_sk = ss_customer_sk"
    assert (
        sql.bind(warehouse.bronze(SALES).read()).rows(
            f"FROM result EXCEPT ALL {cohort_sales_sql}"
        )
        == []
    )
    expected = sql.value(f"SELECT count(*) / 100 {cohort_sales_sql}")
    assert (
        abs(counts["bronze", "store_sales"] - expected) <= 5 * math.sqrt(expected) + 1
    )
    assert (
        counts["bronze", "store_sales"]
        >= counts["silver", "store_sales"]
        >= counts["gold", "fact_store_sales"]
        > 0
    )


@pytest.mark.parametrize("job", [full_load, conform_declared_schema])
def test_schema_mismatch_fails_job_before_any_write(spark, awkward_dir, tmp_path, job):
    input_dir = tmp_path / "inputs"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns("src_store.parquet")
    )
    fields = {
        name: data_type
        for name, data_type in SRC_STORE.fields.items()
        if name != "s_zip"
    }
    write_input(
        input_dir, define_schema(SRC_STORE.name, **fields | {"s_floor_space": INT}), []
    )
    with pytest.raises(
        SchemaMismatch,
        match="s_floor_space should be bigint but is int.*s_zip .* is missing",
    ):
        job(spark, str(input_dir), str(tmp_path / "warehouse"))
    assert not Path(tmp_path / "warehouse").exists()


def test_create_warehouse_writes_declared_schemas(spark):
    warehouse = Warehouse(spark)
    create_warehouse(warehouse)
    for entity in ENTITIES:
        for table in (
            warehouse.bronze(entity),
            warehouse.silver(entity),
            warehouse.gold(entity),
        ):
            assert (
                spark.read.parquet(*table.read().inputFiles()).schema
                == table.schema.struct
            )


def test_length_validation_counts_code_points_without_dropping_or_truncating_rows(
    spark,
):
    states = ["NY", "\U0001f600\U0001f600", "", None, "NY ", "NY "]
    df = create_df(spark, SRC_STORE, [{"s_state": state} for state in states])
    valid_df, invalid_df = split_by_length_validity(df, SRC_STORE)
    assert bag(valid_df) + bag(invalid_df.drop("violations")) == bag(df)
    assert (
        invalid_df.select("s_state", "violations").collect()
        == [("NY ", [("s_state", 2, 3)])] * 2
    )
