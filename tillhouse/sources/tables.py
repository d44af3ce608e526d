"""Merge-on-read tables: a base snapshot plus incremental changes, each a plain Parquet dataset.

Replacing or compacting a table starts a new generation, after which only running jobs need the older ones.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.schemas import BIGINT, FLAG, TableSchema, define_schema
from tillhouse.operators.joins import null_safe_semi_join, split_by_bloom_filter
from tillhouse.session import COMPRESSION
from tillhouse.sources.files import Folder
from tillhouse.sources.layouts import Layout
from tillhouse.sources.publishing import Marks, Progress, Publisher

# Metadata columns: the version that wrote a row, and a tombstone flag that deletes earlier rows with the same key.
VERSION, _REMOVED = "_version", "_removed"


class Table:
    """A versioned Parquet table. Before the first write, it reads as empty and has version 0.

    With a `key`, it supports upserts. Without one, it is an append-only feed for downstream consumers.
    """

    # Auto-compaction threshold. With a refresh every minute, this compacts once a day.
    max_change_folders = 1440
    # Below this size, building a Bloom filter costs more than the shuffle it could save.
    min_bytes_to_sift = 8 * 2**20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        layout: Layout,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.layout = layout
        self.key = list(key)
        self._stored = define_schema(
            schema.name, **schema.fields, **{VERSION: BIGINT, _REMOVED: FLAG}
        )
        self._publisher = Publisher(Folder(spark, path))

    @property
    def mark_name(self) -> str:
        """This table's key in consumer offsets. Includes the parent folder, which is the load ID for state tables."""
        return "/".join(self.path.split("/")[-2:])

    @property
    def version(self) -> int:
        return self._publisher.latest().version

    @property
    def marks(self) -> Marks:
        return self._publisher.latest().marks

    def exists(self) -> bool:
        return self.version > 0

    def position_in(self, feed: "Table") -> int:
        """Return the last version of `feed` that this table has consumed."""
        return self.marks.get(feed.mark_name, 0)

    def past_marks(self) -> Iterator[tuple[int, Marks]]:
        """Yield each version in the current generation with its offsets, newest first."""
        current = self._publisher.latest()
        for version in reversed(
            range(max(current.base_version, 1), current.version + 1)
        ):
            yield version, self._publisher.progress_in(current.folder(version)).marks

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in `keys_df`. Later writes do not affect it."""
        return self._rows(self._publisher.latest(), keys_df)

    def watch(self, *, net: bool = False) -> Callable[[], tuple[DataFrame, DataFrame]]:
        """Start tracking changes and return a function that reads the before and after images of keys written since.

        All other rows are unchanged. If a new base was written, every key is treated as changed.
        With `net`, untouched rows may be omitted from both images, which saves one of two table scans.
        """
        start = self._publisher.latest()

        def read_change_images() -> tuple[DataFrame, DataFrame]:
            end = self._publisher.latest()
            changes = (
                self._scan(end, after=start.version)
                if self.key and end.generation == start.generation
                else None
            )
            if changes is None or not net:
                return self._rows(start, changes), self._rows(end, changes)
            inserts = changes.filter(F.isnull(_REMOVED))
            tombstones = changes.filter(_REMOVED)
            if end.version > start.version + 1:
                inserts = self._surviving(inserts, tombstones)
            return self._rows(start, tombstones), inserts.drop(VERSION, _REMOVED)

        return read_change_images

    def read_after(self, version: int) -> DataFrame:
        """Read the rows appended to a feed after `version`, with each row's version in the `VERSION` column."""
        return (
            self._scan(self._publisher.latest(), version)
            .filter(F.col(VERSION) > version)
            .drop(_REMOVED)
        )

    def read_with_outdated(self) -> DataFrame:
        """Read all data rows in the current generation, including superseded and deleted ones."""
        return (
            self._scan(self._publisher.latest(), after=0)
            .filter(F.isnull(_REMOVED))
            .drop(VERSION, _REMOVED)
        )

    def narrow(
        self, rows: DataFrame, other: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """If this table is large, Bloom-filter its `rows` before a join to drop most with no match in `other`."""
        return (
            split_by_bloom_filter(rows, other, join_keys)[0]
            if self._is_large()
            else rows
        )

    def replace(
        self, rows: DataFrame, offsets: Marks | None = None, *, clustered: bool = False
    ) -> None:
        """Overwrite the table with `rows`.

        Set `clustered` to skip the shuffle if the input already has file-sized partitions, as when read from another
        table. Each partition is still sorted, so filters on the layout column can skip most of each file.
        """
        current = self._publisher.latest()
        rows = self.schema.conform(rows)
        self._write(
            rows if clustered else self.layout.cluster(rows),
            current.with_new_base(current.version + 1, offsets or {}),
        )

    def replace_split(
        self, rows: DataFrame, flag_col: str, other_table: "Table", offsets: Marks
    ) -> None:
        """In one pass, overwrite this table with the rows where `flag_col` is true, and `other_table` where false.

        The input is assumed to be `clustered` (see `replace`).
        """
        rows = rows.select(flag_col, *self.schema.columns)
        with self._publisher.draft() as draft:
            writer = rows.sortWithinPartitions(
                flag_col, self.layout.column
            ).write.partitionBy(flag_col)
            writer.parquet(draft.path, compression=COMPRESSION)
            for table, partition in (
                (other_table, f"{flag_col}=false"),
                (self, f"{flag_col}=true"),
            ):
                current = table._publisher.latest()
                if draft.exists(partition):
                    table._publisher.publish(
                        draft.subfolder(partition),
                        current.with_new_base(current.version + 1, offsets),
                    )
                else:
                    table.replace(table.schema.empty(self.spark), offsets)

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self.replace(self.schema.empty(self.spark))

    def append(
        self,
        rows: DataFrame,
        offsets: Marks | None = None,
        *,
        unless_empty: bool = False,
    ) -> None:
        """Append `rows`. New `offsets` commit a version even for empty input, unless `unless_empty` is set."""
        self._add_changes(
            self._stored.pad(self.schema.conform(rows)), offsets, unless_empty
        )

    def upsert(
        self, rows: DataFrame, delete_keys: DataFrame, offsets: Marks | None = None
    ) -> None:
        """Delete existing rows whose key is in `delete_keys` (null-safe match) and insert `rows`."""
        tombstones = delete_keys.selectExpr(*self.key, f"true AS {_REMOVED}").distinct()
        self._add_changes(
            self._stored.pad(self.schema.conform(rows)).union(
                self._stored.pad(tombstones)
            ),
            offsets,
        )

    def compact(self) -> str:
        """Merge any changes into a new base and return the base path, which any Parquet reader can read directly."""
        current = self._publisher.latest()
        if current.version > current.base_version:
            self.rewrite(lambda rows: rows)
        return f"{self.path}/{self._publisher.latest().folder(current.version)}"

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to all rows and write a new base. Preserves versions and offsets so consumers can resume."""
        current = self._publisher.latest()
        rows = self.read() if self.key else self._scan(current, after=0).drop(_REMOVED)
        self._write(
            self.layout.cluster(transform(rows)),
            current.with_new_base(current.version, current.marks),
        )

    def release_superseded(self) -> list[str]:
        """Delete old generations written only by this instance, and return any remaining stale paths."""
        return self._publisher.release_superseded()

    def _rows(self, progress: Progress, keys_df: DataFrame | None) -> DataFrame:
        rows = self._scan(progress, after=0)
        unaffected = None
        if keys_df is not None:
            # Filter by key first so that applying a day's tombstones never shuffles the entire base.
            rows = null_safe_semi_join(
                self.narrow(rows, keys_df, self.key), keys_df, self.key
            )
        if self.key and progress.version > progress.base_version:
            rows = rows.filter(F.isnull(_REMOVED))
            tombstones = self._scan(progress, after=progress.base_version).filter(
                _REMOVED
            )
            if keys_df is None and self._is_large():
                rows, unaffected = split_by_bloom_filter(rows, tombstones, self.key)
            rows = self._surviving(rows, tombstones)
        return (rows if unaffected is None else unaffected.union(rows)).drop(
            VERSION, _REMOVED
        )

    def _surviving(self, rows: DataFrame, tombstones: DataFrame) -> DataFrame:
        """Drop rows whose key has a tombstone in a later version."""
        tombstones = tombstones.groupBy(*self.key).agg(F.max(VERSION))
        tombstones = tombstones.toDF(*(f"_{name}" for name in self.key), "_removed_at")
        key_condition = " AND ".join(f"{name} <=> _{name}" for name in self.key)
        is_superseded = F.expr(
            f"{key_condition} AND coalesce({VERSION}, 0) < _removed_at"
        )
        return rows.join(tombstones, is_superseded, "left_anti")

    def _is_large(self) -> bool:
        return (
            self._publisher.size(self._publisher.latest().generation)
            >= self.min_bytes_to_sift
        )

    def _add_changes(
        self, changes: DataFrame, offsets: Marks | None, unless_empty: bool = False
    ) -> None:
        current = self._publisher.latest()
        if current.version - current.base_version >= self.max_change_folders:
            self.compact()
        pending = self._publisher.latest().with_changes(offsets or {})
        versioned_changes = changes.withColumn(
            VERSION, F.lit(pending.version).cast(BIGINT)
        )
        self._write(
            self.layout.cluster(versioned_changes),
            pending,
            unless_empty or pending.marks == current.marks,
        )

    def _write(
        self, rows: DataFrame, progress: Progress, unless_empty: bool = False
    ) -> None:
        with self._publisher.draft() as draft:
            rows.sortWithinPartitions(self.layout.column).write.parquet(
                draft.path, compression=COMPRESSION
            )
            if not (
                unless_empty
                and self.spark.read.schema(rows.schema).parquet(draft.path).isEmpty()
            ):
                self._publisher.publish(draft, progress)

    def _scan(self, progress: Progress, after: int) -> DataFrame:
        versions = range(max(after + 1, progress.base_version), progress.version + 1)
        paths = [f"{self.path}/{progress.folder(version)}" for version in versions]
        return (
            self.spark.read.schema(self._stored.struct).parquet(*paths)
            if paths
            else self._stored.empty(self.spark)
        )


def is_behind(consumer: Table, feed: Table) -> bool:
    return consumer.position_in(feed) < feed.version


def get_latest_offsets(*feeds: Table) -> Marks:
    """Return the current version of each feed as consumer offsets."""
    return {feed.mark_name: feed.version for feed in feeds}


def read_unconsumed(consumer: Table, feed: Table) -> tuple[DataFrame, Marks]:
    """Return the rows in `feed` that `consumer` has not processed, and the offsets to commit after processing."""
    return feed.read_after(consumer.position_in(feed)).drop(
        VERSION
    ), get_latest_offsets(feed)
