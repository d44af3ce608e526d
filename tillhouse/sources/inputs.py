"""A folder of input tables: extracts, change logs, run history and sale requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.schemas import TableSchema
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder

# Larger backlogs are split into multiple micro-batches, each of which is cached during processing.
MAX_BYTES_PER_BATCH = 32 * 2**30


class SchemaMismatch(ValueError):
    """A declared column is missing from an input or has the wrong data type."""


class Inputs:
    """Tables stored as `<folder>/<name>.parquet`, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: TableSchema) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: TableSchema) -> DataFrame:
        return self.spark.read.schema(table.struct).parquet(self.path(table))

    def read_if_present(self, table: TableSchema) -> DataFrame:
        """Like `read`, but return an empty DataFrame for a missing table, such as a log with no data yet."""
        is_present = self._existing_folder().exists(f"{table.name}.parquet")
        return self.read(table) if is_present else table.empty(self.spark)

    def stream(self, table: TableSchema) -> DataFrame:
        """Read a table as a file stream. A table that does not exist yet is treated as empty."""
        # By default Spark skips files over a week older than the newest one, which could drop copied files.
        reader = self.spark.readStream.schema(table.struct).option(
            "maxFileAge", "36500d"
        )
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        # The file source requires a glob to read a single file or a path that does not exist yet.
        return reader.parquet(
            f"{self._existing_folder().path}/{{{table.name}.parquet}}"
        )

    def deliver(self, table: TableSchema, df: DataFrame) -> None:
        """Append `df` to a table as new files for streaming readers to pick up."""
        table.conform(df).write.mode("append").parquet(self.path(table))

    def check(self, *tables: TableSchema) -> None:
        """Validate input schemas, raising SchemaMismatch if a declared column is missing or has the wrong type."""
        errors_by_table = run_concurrently(
            self.spark, (partial(self._mismatches, table) for table in tables)
        )
        if errors := [
            error for table_errors in errors_by_table for error in table_errors
        ]:
            raise SchemaMismatch("; ".join(errors))

    def _existing_folder(self) -> Folder:
        folder = Folder(self.spark, self.folder)
        if not folder.exists():
            raise FileNotFoundError(f"There is no input folder {self.folder}.")
        return folder

    def _mismatches(self, table: TableSchema) -> list[str]:
        df = self.spark.read.parquet(self.path(table), mergeSchema=True)
        actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
        expected_types = {
            field.name: field.dataType.simpleString() for field in table.struct
        }
        return [
            f"{table.name}.{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
