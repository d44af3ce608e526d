"""Pure-Python reference merges, applied batch by batch, for validating the set-based implementations."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, time

from tillhouse.model.entities import CUSTOMER, SALES, Entity
from tillhouse.operators.changes import ARRIVAL_ORDER_COLUMNS


def md5(*values) -> str:
    return hashlib.md5(
        "".join("" if value is None else str(value) for value in values).encode()
    ).hexdigest()


def iter_deduplicated_batches(
    entity: Entity, change_log: list[dict]
) -> Iterator[tuple[datetime, list[dict]]]:
    """Yield each batch's timestamp and latest change per key, in arrival order.

    Changes whose first key column is null have no merge key and are all retained.
    """
    latest_by_batch = defaultdict(dict)
    for change in sorted(
        change_log, key=lambda change: [change[name] for name in ARRIVAL_ORDER_COLUMNS]
    ):
        key = tuple(change[name] for name in entity.bronze_key)
        if key[0] is None:
            key = tuple(change[name] for name in ARRIVAL_ORDER_COLUMNS)
        if change["change_action"] in ("DELETE", "INSERT", "UPDATE"):
            latest_by_batch[change["batch_ts"]].pop(key, None)
            latest_by_batch[change["batch_ts"]][key] = change
    return (
        (batch_ts, list(changes.values()))
        for batch_ts, changes in latest_by_batch.items()
    )


def filter_by_key(rows: list[dict], column: str, value: int | None) -> list[dict]:
    """Return the rows where `column` equals `value`. As in SQL, null never matches."""
    return [row for row in rows if value is not None and row[column] == value]


def apply_legacy_dimension_merges(
    entity: Entity, silver: list[dict], gold: list[dict], change_log: list[dict]
) -> None:
    """Apply a customer or store change log to `silver` and `gold` in place, as the legacy warehouse does."""
    [key] = entity.key
    for batch_ts, changes in iter_deduplicated_batches(entity, change_log):
        for change in changes:
            matched_rows = filter_by_key(silver, key, change[entity.bronze_key[0]])
            values = {
                name: change[source_column]
                for name, source_column in entity.renamed.items()
            }
            values |= _legacy_hashes(entity, change, inserting=not matched_rows)
            if not _merge_into_silver(silver, matched_rows, change, values):
                continue
            is_delete = change["change_action"] == "DELETE"
            current_versions = [
                row
                for row in filter_by_key(gold, key, values[key])
                if row["current_flag"]
            ]
            for row in current_versions:
                if is_delete or row["attribute_hash"] != values["attribute_hash"]:
                    row.update(to_dt=batch_ts, current_flag=False)
            if not current_versions and not is_delete:
                gold.append(
                    values | {"from_dt": batch_ts, "to_dt": None, "current_flag": True}
                )


def apply_legacy_sales_merges(
    silver: list[dict], fact: list[dict], change_log: list[dict]
) -> None:
    """Apply the sales change log to `silver` and `fact` in place, using the legacy merge key (ticket number)."""
    for _, changes in iter_deduplicated_batches(SALES, change_log):
        for change in changes:
            if change["ss_ticket_number"] is None and _merge_into_silver(
                silver, [], change, _to_silver_line(change)
            ):
                fact.append(_to_fact_row(silver[-1]))
        for ticket in {change["ss_ticket_number"] for change in changes} - {None}:
            ticket_changes = [
                change for change in changes if change["ss_ticket_number"] == ticket
            ]
            matched_rows = [row for row in silver if row["ticket_number"] == ticket]
            modified_flags = [
                _merge_into_silver(
                    silver, matched_rows, change, _to_silver_line(change)
                )
                for change in (ticket_changes[-1:] if matched_rows else ticket_changes)
            ]
            if not any(modified_flags):
                continue
            active_lines = [
                row
                for row in silver
                if row["ticket_number"] == ticket and not row["is_deleted"]
            ]
            existing_count = sum(row["ticket_number"] == ticket for row in fact)
            fact[:] = [row for row in fact if row["ticket_number"] != ticket]
            fact.extend(
                map(
                    _to_fact_row,
                    (
                        active_lines[:1] * existing_count
                        if existing_count
                        else active_lines
                    ),
                )
            )


def _merge_into_silver(
    silver: list[dict], matched_rows: list[dict], change: dict, values: dict
) -> bool:
    """Apply one change as an upsert or soft delete of `matched_rows`, and return whether `silver` was modified."""
    updates = (
        {"is_deleted": True}
        if change["change_action"] == "DELETE"
        else values | {"is_deleted": False}
    )
    if not matched_rows and not updates["is_deleted"]:
        silver.append(updates)
        return True
    is_modified = any(row | updates != row for row in matched_rows)
    for row in matched_rows:
        row.update(updates)
    return is_modified


def _legacy_hashes(entity: Entity, change: dict, inserting: bool) -> dict:
    if entity is CUSTOMER:
        email_hash = (
            None
            if change["c_email_address"] is None
            else md5(change["c_email_address"])
        )
        hash_inputs, extra_hashes = change | {"c_email_address": email_hash}, {
            "email_address_hash": email_hash
        }
    else:
        zip_code = change["s_zip"] if inserting else change["s_country"]
        hash_inputs, extra_hashes = (
            change | {"s_store_id": change["s_store_sk"], "s_zip": zip_code},
            {},
        )
    return extra_hashes | {
        "attribute_hash": md5(*(hash_inputs[name] for name in entity.tracked))
    }


def _to_silver_line(change: dict) -> dict:
    line = {
        name: change[source_column]
        for name, source_column in SALES.renamed.items()
        if name != "ss_sold_date"
    }
    time_match = re.fullmatch(r"(\d\d?):(\d\d?):(\d\d?)", change["ss_sold_time"] or "")
    hour, minute, second = map(int, time_match.groups()) if time_match else (99, 99, 99)
    is_valid_timestamp = (
        change["ss_sold_date"] and hour < 24 and minute < 60 and second < 60
    )
    return line | {
        "sold_at": (
            datetime.combine(change["ss_sold_date"], time(hour, minute, second))
            if is_valid_timestamp
            else None
        )
    }


def _to_fact_row(line: dict) -> dict:
    parts = ("year", "month", "day", "hour", "minute")
    return line | {
        f"sale_{part}": getattr(line["sold_at"], part, None) for part in parts
    }
