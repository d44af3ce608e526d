"""Helpers for building small DataFrames and comparing Spark results with reference SQL queries."""

import random
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.definitions import expand_definitions
from tillhouse.model.schemas import TableSchema

NUM_INPUT_BATCHES = 4


def create_df(
    spark: SparkSession, schema: str | TableSchema, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.struct
    )
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def write_input(folder: Path, schema: TableSchema, rows: Iterable[Mapping]) -> Path:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = folder / f"{schema.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema.struct, rows), table_dir / "_draft")
    return (table_dir / "_draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def read_input(data_dir: str | Path, schema: TableSchema) -> list[dict]:
    return pq.read_table(f"{data_dir}/{schema.name}.parquet").to_pylist()


def insert(day: int, **values) -> dict:
    """Build a change-log row that inserts `values` on the given day of January 2025."""
    return {
        "change_seq": day,
        "change_action": "INSERT",
        "batch_ts": datetime(2025, 1, day),
        **values,
    }


def split_into_batches(
    rows: list[dict], time_column: str, in_order: bool
) -> list[list[dict]]:
    """Split rows into `NUM_INPUT_BATCHES` overlapping batches, in time order if `in_order`, else in random order."""
    rows = (
        sorted(rows, key=lambda row: row[time_column])
        if in_order
        else random.Random(3).sample(rows, len(rows))
    )
    batch_size = len(rows) // NUM_INPUT_BATCHES + 1
    return [
        rows[max(start - 5, 0) : start + batch_size]
        for start in range(0, NUM_INPUT_BATCHES * batch_size, batch_size)
    ]


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def bag(rows: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect()))


class Sql:
    """In-process DuckDB database over an input directory. Statements may reference SQL definitions as `${name}`."""

    def __init__(self, data_dir: str | Path):
        self._db = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._db.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )

    def bind(self, result: DataFrame | pa.Table) -> "Sql":
        """Register a DataFrame or Arrow table as the DuckDB view `result`."""
        self._db.register(
            "result", result if isinstance(result, pa.Table) else result.toArrow()
        )
        return self

    def rows(self, statement: str) -> list[tuple]:
        return self._db.execute(expand_definitions(statement)).fetchall()

    def row(self, statement: str) -> tuple:
        [row] = self.rows(statement)
        return row

    def value(self, statement: str):
        [value] = self.row(statement)
        return value

    def assert_equal(self, result: DataFrame | pa.Table, statement: str) -> None:
        """Assert that `result` and the query have the same schema and rows, including duplicates, in any order.

        Doubles are compared at single precision to tolerate rounding differences.
        """
        self.bind(result).rows(f"CREATE OR REPLACE TABLE expected AS {statement}")
        actual_schema, expected_schema = (
            [column[:2] for column in self.rows(f"DESCRIBE {name}")]
            for name in ("result", "expected")
        )
        assert actual_schema == expected_schema
        columns = ", ".join(
            f"{name}::FLOAT" if data_type == "DOUBLE" else name
            for name, data_type in expected_schema
        )
        for left, right in (("result", "expected"), ("expected", "result")):
            extra_rows = self.rows(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} ORDER BY ALL"
            )
            assert (
                not extra_rows
            ), f"{len(extra_rows)} rows only in {left}, such as {extra_rows[:3]}"


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
