"""Warehouse directory layout and table access.

    <root>/{bronze,silver,gold}/<table>   the twelve warehouse tables
    <root>/marts/<table>                  data marts maintained by streaming jobs
    <root>/quarantine/<table>             rejected rows
    <root>/ops/<table>                    the run log and stream landing tables
    <root>/state/<load id>/...            journals and stream checkpoints, reset by each new load

Load IDs are unique across warehouses, so offsets in a table restored from another load do not apply to this one.
"""

import hashlib
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.model.entities import ENTITIES, SALES, Entity
from tillhouse.model.schemas import TASK_RUNS, TableSchema, define_schema
from tillhouse.session import scratch_folder
from tillhouse.sources.files import Folder
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.layouts import Layout, days, key_range_layout
from tillhouse.sources.tables import Table

PENDING_LINES = define_schema("waiting_lines", **SALES.gold.fields)

_initial_state_lock = threading.Lock()


class WarehouseNotLoaded(RuntimeError):
    """The warehouse was never loaded or created, or its last load did not finish."""


class Warehouse:
    """The tables stored under `root`, which defaults to a new folder in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or scratch_folder(spark, "warehouse"))
        self._tables: dict[str, Table] = {}
        self._load_ids: dict[int, dict[str, str]] = {}

    @property
    def root(self) -> str:
        return self._folder.path

    def table(
        self, area: str, schema: TableSchema, layout: Layout, key: Sequence[str] = ()
    ) -> Table:
        path = f"{self.root}/{area}/{schema.name}"
        if path not in self._tables:
            self._tables[path] = Table(self.spark, path, schema, layout, key)
        return self._tables[path]

    def bronze(self, entity: Entity) -> Table:
        return self.table(
            "bronze",
            entity.bronze,
            key_range_layout(entity.bronze_key[0]),
            entity.bronze_key,
        )

    def silver(self, entity: Entity) -> Table:
        return self.table(
            "silver", entity.silver, key_range_layout(entity.key[0]), entity.key
        )

    def gold(self, entity: Entity) -> Table:
        key = [*entity.key, "from_dt"] if entity.valid_from else entity.key
        return self.table("gold", entity.gold, key_range_layout(entity.key[0]), key)

    def layers(self) -> dict[str, list[Table]]:
        table_getters = {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": self.gold,
        }
        return {
            layer: [get_table(entity) for entity in ENTITIES]
            for layer, get_table in table_getters.items()
        }

    def journal(self, entity: Entity) -> Table:
        """Return the history table for keys changed since the load, used to update silver and gold."""
        return self.table(
            self.state_area(), entity.journal, key_range_layout(entity.key[0])
        )

    def mirrored(self, entity: Entity) -> Table:
        """Return the table of change log records that have been applied to bronze."""
        return self.table(
            self.bronze_state_area(), entity.log, key_range_layout(entity.bronze_key[0])
        )

    def landed(self, entity: Entity) -> Table:
        """Return the landing table holding the entity's deduplicated change log."""
        return self.table("ops", entity.log, days("batch_ts"))

    def waiting_lines(self) -> Table:
        """Return the index of active silver sales excluded from the fact table because a dimension row is missing."""
        return self.table(
            self.state_area(),
            PENDING_LINES,
            key_range_layout("ticket_number"),
            SALES.key,
        )

    def run_log(self) -> Table:
        return self.table("ops", TASK_RUNS, days("scheduled_time"))

    def register_views(self) -> None:
        """Register current table snapshots as temp views named `<layer>_<table>`, and the run log as `task_runs`."""
        for layer, tables in self.layers().items():
            for table in tables:
                table.read().createOrReplaceTempView(f"{layer}_{table.schema.name}")
        self.run_log().read().createOrReplaceTempView(TASK_RUNS.name)

    def own_logs(self) -> Inputs:
        """Return the internal change logs that record the warehouse's own appends to bronze."""
        return Inputs(
            self.spark, self._folder.make_subfolder(f"{self.state_area()}/changes")
        )

    def stream_position(self, area: str, consumer: str, inputs: Inputs) -> str:
        """Return the streaming checkpoint location for `consumer` and the given input folder."""
        return f"{self.root}/{area}/_positions/{consumer}-{hashlib.sha256(inputs.folder.encode()).hexdigest()[:16]}"

    def state_area(self) -> str:
        """Return the relative path for state scoped to the current silver and gold layers."""
        return f"state/{self._current_load()['load']}"

    def bronze_state_area(self) -> str:
        """Return the relative path for the current bronze state, which survives a rebuild of silver and gold."""
        return f"state/{self._current_load()['extraction']}"

    @contextmanager
    def loading(self, *, keep_bronze: bool = False) -> Iterator[None]:
        """Start a load with new refresh state, and mark it finished only if the `with` block succeeds."""
        load_number = self._loads_started() + 1
        self._start_load(
            load_number, self._current_load()["extraction"] if keep_bronze else None
        )
        yield
        self._folder.create_json(f"_loads/{load_number}.finished", {})

    def is_loaded(self) -> bool:
        return self._folder.exists(f"_loads/{self._loads_started()}.finished")

    def require_loaded(self) -> None:
        if not self.is_loaded():
            raise WarehouseNotLoaded(f"{self.root} holds no finished load.")

    def _start_load(self, load_number: int, extraction_id: str | None = None) -> None:
        load_id = uuid.uuid4().hex
        self._folder.create_json(
            f"_loads/{load_number}.started",
            {"load": load_id, "extraction": extraction_id or load_id},
        )

    def _current_load(self) -> dict[str, str]:
        """Return the latest load and extraction IDs. Tables populated individually before any load belong to load 0."""
        load_number = self._loads_started()
        with _initial_state_lock:
            if load_number not in self._load_ids:
                if not self._folder.exists(f"_loads/{load_number}.started"):
                    self._start_load(load_number)
                self._load_ids[load_number] = self._folder.read_json(
                    f"_loads/{load_number}.started"
                )
        return self._load_ids[load_number]

    def _loads_started(self) -> int:
        load_number = max(self._load_ids, default=0)
        while self._folder.exists(f"_loads/{load_number + 1}.started"):
            load_number += 1
        return load_number
