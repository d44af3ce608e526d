"""Log refresh steps using the same schema as the run history that `audits.runs` reads."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.functions.clock import utc_now
from tillhouse.model.entities import CUSTOMER, DIMENSIONS, ENTITIES, ITEM, SALES, STORE
from tillhouse.sources.warehouse import Warehouse

# The names of the nine steps of a refresh.
ROOT_STEP = "root_process_data"
SILVER_STEPS = {
    CUSTOMER: "task_process_stage_customer",
    ITEM: "task_process_stage_item",
    STORE: "task_process_stage_store",
    SALES: "task_process_stage_store_sales",
}
GOLD_STEPS = {
    CUSTOMER: "task_process_dim_customer",
    ITEM: "task_process_dim_item",
    STORE: "task_process_dim_store",
    SALES: "task_process_fact_store_sales",
}

_PREDECESSORS = {
    ROOT_STEP: [],
    **{SILVER_STEPS[entity]: [ROOT_STEP] for entity in ENTITIES},
    **{GOLD_STEPS[entity]: [SILVER_STEPS[entity]] for entity in DIMENSIONS},
    GOLD_STEPS[SALES]: [
        SILVER_STEPS[SALES],
        *(GOLD_STEPS[entity] for entity in DIMENSIONS),
    ],
}


class RefreshCycle:
    """Context manager that tracks one refresh cycle and appends its steps to the run log on exit, even on failure.

    Steps that never started are logged as SKIPPED.
    """

    def __init__(self, warehouse: Warehouse):
        self.scheduled_time = utc_now()
        self._warehouse = warehouse
        self._runs = {
            name: {
                "task_name": name,
                "predecessors": list(predecessors),
                "task_state": "SKIPPED",
            }
            for name, predecessors in _PREDECESSORS.items()
        }

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        run = self._runs[name]
        run["started_time"] = utc_now()
        try:
            yield
            run["task_state"] = "SUCCEEDED"
        except Exception as error:
            run.update(
                task_state="FAILED", error_message=f"{type(error).__name__}: {error}"
            )
            raise
        finally:
            run["completed_time"] = utc_now()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        log_table = self._warehouse.run_log()
        cycle_fields = {
            "cycle_id": log_table.version + 1,
            "deployment": self._warehouse.root,
            "scheduled_time": self.scheduled_time,
        }
        numbered_runs = enumerate(
            self._runs.values(), start=log_table.marks.get("run_id", 0) + 1
        )
        rows = [
            {"run_id": run_id, **cycle_fields, **run} for run_id, run in numbered_runs
        ]
        arrow_table = pa.Table.from_pylist(
            rows, to_arrow_schema(log_table.schema.struct)
        )
        log_table.append(
            log_table.spark.createDataFrame(arrow_table, log_table.schema.struct),
            {"run_id": rows[-1]["run_id"]},
        )
