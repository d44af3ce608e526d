from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import Sql, insert, write_input
from tillhouse.cli import main
from tillhouse.model.entities import CUSTOMER, ITEM, SALES
from tillhouse.session import run_concurrently, shared_folder, staging
from tillhouse.sources.warehouse import Warehouse


def test_job_accepts_parameters_as_cli_options(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "lines")
    main(
        [
            "job",
            "sales_of_listed_customers",
            awkward_dir,
            "--customers",
            "2",
            "3",
            "--output",
            output_path,
        ],
        spark,
    )
    expected_count = Sql(awkward_dir).value(
        "SELECT count(*) FROM src_store_sales WHERE ss_customer_sk IN (2, 3)"
    )
    assert spark.read.parquet(output_path).count() == expected_count > 0


def test_warehouse_commands_end_to_end(spark, tmp_path, capsys):
    root, logs_dir, backup_dir = (
        str(tmp_path / name) for name in ("warehouse", "logs", "backup")
    )

    def run_command(command: str, *args: str) -> str:
        main(["warehouse", command, root, *args], spark)
        return capsys.readouterr().out

    write_input(
        Path(logs_dir), ITEM.log, [insert(1, i_item_sk=1), insert(2, i_item_sk=2)]
    )
    assert "dim_item" in run_command("create")
    run_command("refresh", "--logs", logs_dir, "--since", "2025-01-02")
    assert run_command("runs", "--state", "SUCCEEDED").count("SUCCEEDED") == 9
    assert "latency_seconds" in run_command("report", "refresh_cycle_latency")
    with pytest.raises(SystemExit, match="Choose from: .*orphan_sales"):
        run_command("report", "misspelt")

    run_command("backup", backup_dir, "--table", "gold/dim_item")
    Warehouse(spark, root).gold(ITEM).clear()
    run_command("restore", backup_dir, "--table", "gold/dim_item")
    assert "gold/dim_item" in run_command("compact")
    assert "[2]" in run_command(
        "sql", "SELECT collect_list(item_id) FROM gold_dim_item"
    )
    assert "wide_sales" in run_command("publish")


def test_add_sales_requires_existing_customer(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    main(["warehouse", "add_customers", warehouse.root], spark)
    with pytest.raises(SystemExit, match="unknown_customer"):
        main(["warehouse", "add_sales", warehouse.root, "--customer-id", "-1"], spark)
    assert not warehouse.bronze(SALES).exists()

    main(
        [
            "warehouse",
            "add_sales",
            warehouse.root,
            "--count",
            "2",
            "--customer-id",
            "1",
        ],
        spark,
    )
    assert warehouse.bronze(CUSTOMER).read().select("c_customer_id").collect() == [
        ("NC_1",)
    ]
    sales_df = (
        warehouse.bronze(SALES).read().select("ss_ticket_number", "ss_customer_sk")
    )
    assert sorted(sales_df.collect()) == [(1, 1), (2, 1)]


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    session = mock_cluster_session("hdfs:///scratch/")
    assert shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_staged_files_are_deleted_on_context_exit(spark):
    with staging(spark) as stage:
        [file_uri] = stage(spark.range(3, numPartitions=1)).inputFiles()
        assert Path.from_uri(file_uri).exists()
    assert not Path.from_uri(file_uri).parent.exists()
