"""Small input tables with frequent edge cases: duplicate keys, nulls, ties and late-arriving changes.

All data is synthetic, including the names, the email addresses and the malformed JSON.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import DataType, DateType, DecimalType, LongType

from tillhouse.model import schemas
from tillhouse.model.entities import CUSTOMER, ENTITIES, ITEM, SALES, STORE, Entity
from tillhouse.model.schemas import TableSchema

# 2024-03-10 02:30 does not exist in New York, the test session's time zone.
SAMPLE_DATES = [
    date(2022, 12, 31),
    *(
        date(2023, month, day)
        for month, day in ((1, 1), (3, 12), (6, 30), (11, 30), (12, 5), (12, 30))
    ),
    *(date(2024, month, day) for month, day in ((2, 14), (2, 15), (3, 9), (3, 10))),
    date(2030, 1, 1),
]
TIME_PARTS = [
    (0, 0, 0),
    (2, 30, 0),
    (9, 5, 7),
    (12, 0, 0),
    (18, 0, 1),
    (21, 15, 0),
    (23, 59, 59),
    (25, 0, 0),
]
TIME_STRINGS = ["00:00:00", "2:30:0", "09:05:07", "9:5:7", "12:00:00", "23:59:59"] * 3
TIME_STRINGS += [
    "24:00:00",
    "1:2:60",
    "",
    "n/a",
    "9:5",
    " 9:5:7",
    "9:5:7\n",
    "9:5:7.5",
    "009:5:7",
    None,
]
BATCH_TIMESTAMPS = [
    start + timedelta(hours=2 * n)
    for start in (datetime(2024, 2, 14), datetime(2024, 3, 9))
    for n in range(24)
]
TEXTS = ["a", "b", "ab", "", "A", " a", "é", "\U0001f600￿", "￿"]
EMAILS = [
    "x@example.org",
    " X@Example.org ",
    "é@example.org",
    "É@example.org",
    "none",
    "",
]
TASKS = [
    "root_process_data",
    "ROOT_Process_Data",
    "task_process_dim_x",
    "process\nfact",
    "b",
    "c",
    "d",
    "processdim",
]
RECEIPTS = [
    "",
    "[]",
    "{}",
    "7",
    "[1, null, [2]]",
    '[{"ticket_id": 3}] x',
    '[{"ticket_id": 4}]]',
    '[{"ticket_id": 5}',
]
FIELD_VALUES = [
    1,
    2,
    9,
    31,
    -4,
    "12",
    "007",
    "-3",
    "1 ",
    2.0,
    1e300,
    2**63,
    str(2**63),
    True,
    False,
    "true",
    None,
    [1],
]


def generate_edge_case_tables(seed: int) -> dict[TableSchema, list[dict]]:
    rng = random.Random(seed)
    tables = {
        schemas.DATE_DIM: [
            {"d_date_sk": key, "d_date": day} for key, day in enumerate(SAMPLE_DATES)
        ],
        schemas.TIME_DIM: [
            dict(zip(schemas.TIME_DIM.columns, (key, *time), strict=True))
            for key, time in enumerate(TIME_PARTS)
        ],
        schemas.TASK_RUNS: [
            _run(rng, run_id) for run_id in rng.sample(range(1000), 400)
        ],
        schemas.SALE_REQUESTS: _with_duplicates(
            rng,
            [
                _random_request(rng, request_id)
                for request_id in rng.sample(range(999), 80)
            ],
        ),
    }
    for entity in ENTITIES:
        initial_rows = _with_duplicates(
            rng,
            [
                _random_bronze_row(rng, entity, keys=8)
                for _ in range(400 if entity is SALES else 18)
            ],
        )
        tables[entity.source] = initial_rows
        tables[entity.log] = _with_duplicates(rng, _changes(rng, entity, initial_rows))
    return tables


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))


def _or_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _random_value(rng: random.Random, data_type: DataType):
    match data_type:
        case LongType():
            return rng.randrange(len(SAMPLE_DATES) + 1)
        case DecimalType():
            return Decimal(rng.randrange(-200, 3000)) / 100
        case DateType():
            return rng.choice(SAMPLE_DATES)
        case _:
            return rng.choice(TEXTS) * (12 if rng.random() < 0.02 else 1)


def _random_bronze_row(rng: random.Random, entity: Entity, keys: int) -> dict:
    """Generate a bronze row with key ranges sized by `keys`. Keys are skewed: about a third of rows get key 1."""

    def skewed_key(limit: int) -> int | None:
        return _or_null(rng, 1 if rng.random() < 1 / 3 else rng.randrange(limit))

    row = {
        name: _or_null(rng, _random_value(rng, data_type))
        for name, data_type in entity.bronze.fields.items()
    }
    if entity is SALES:
        row |= {
            SALES.renamed[parent.key[0]]: skewed_key(keys + 1)
            for parent in (CUSTOMER, ITEM, STORE)
        }
        row |= {
            "ss_ticket_number": skewed_key(8 * keys),
            "ss_sold_time": rng.choice(TIME_STRINGS),
        }
        return row | {"ss_sold_time_sk": rng.randrange(len(TIME_PARTS) + 1)}
    if entity is CUSTOMER:
        row |= {
            "c_email_address": _or_null(rng, rng.choice(EMAILS)),
            "c_login": rng.choice([*TEXTS, *[None] * 20]),
        }
        row["c_created_date"] = dict(enumerate(SAMPLE_DATES)).get(
            row["c_first_sales_date_sk"]
        )
    return row | {entity.bronze_key[0]: skewed_key(keys)}


def _changes(
    rng: random.Random, entity: Entity, initial_rows: list[dict]
) -> list[dict]:
    """Generate CDC events for new rows, full-row rewrites and single-field updates, some arriving out of order."""
    seen_rows, changes = list(initial_rows), []
    for index, batch_ts in enumerate(
        sorted(rng.choices(BATCH_TIMESTAMPS, k=300 if entity is SALES else 150))
    ):
        row = new_row = _random_bronze_row(rng, entity, keys=16)
        if rng.random() < 0.6:
            field = rng.choice(entity.bronze.columns)
            row = rng.choice(seen_rows[-3:] if rng.random() < 0.5 else seen_rows) | {
                field: new_row[field]
            }
        metadata = {
            "change_seq": 3 * index,
            "batch_ts": (
                rng.choice(BATCH_TIMESTAMPS) if rng.random() < 0.1 else batch_ts
            ),
        }
        action = rng.choice(
            ["INSERT", "UPDATE", "PAIR", "DELETE"] * 5 + ["update", "NOOP"]
        )
        if action == "PAIR":
            before_image = rng.choice([new_row, row]) | {
                name: row[name] for name in entity.bronze_key
            }
            changes.append(before_image | metadata | {"change_action": "DELETE"})
        changes.append(
            row | metadata | {"change_action": "INSERT" if action == "PAIR" else action}
        )
        seen_rows.append(row)
    return changes


def _run(rng: random.Random, run_id: int) -> dict:
    batch_ts = rng.choice(BATCH_TIMESTAMPS)
    scheduled_time = batch_ts + timedelta(
        minutes=rng.choice([0, 0, 10, 59]), days=rng.choice([0, 0, -120])
    )
    return {
        "run_id": run_id,
        "cycle_id": rng.randrange(30),
        "deployment": rng.choice(["north", "North"]),
        "task_name": rng.choice(TASKS),
        "predecessors": _or_null(
            rng,
            [
                _or_null(rng, name.upper())
                for name in rng.sample(TASKS, rng.randrange(3))
            ],
        ),
        "task_state": rng.choice(
            ["FAILED", "SKIPPED"] * 4 + ["SUCCEEDED"] * 2 + ["CANCELLED", "failed"]
        ),
        "scheduled_time": scheduled_time,
        "started_time": _or_null(rng, scheduled_time + timedelta(seconds=1)),
        "completed_time": _or_null(
            rng,
            scheduled_time + timedelta(seconds=rng.choice([0.25, 30, 60, 60.000001])),
        ),
        "error_message": _or_null(rng, "first line\nsecond line"),
    }


def _random_request(rng: random.Random, request_id: int) -> dict:
    fields = ["customer_id", "ticket_id", "create_new_customer", "Ticket_Id"]
    entries = [
        {name: rng.choice(FIELD_VALUES) for name in rng.sample(fields, 3)}
        for _ in range(4)
    ]
    return {
        "request_id": request_id,
        "requested_at": rng.choice(BATCH_TIMESTAMPS)
        + timedelta(minutes=30, seconds=5.5),
        "no_of_records": rng.choice([None, -1, 0, 1, 2, 7]),
        "create_new_customer": rng.choice([None, False, True]),
        "customer_id": rng.choice([None, -1, 1, 5]),
        "receipt_json": rng.choice(
            [None, None, rng.choice(RECEIPTS), json.dumps(entries, indent=1)]
        ),
    }
