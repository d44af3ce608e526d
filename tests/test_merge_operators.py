from collections import Counter
from datetime import datetime

from tests.support import bag, create_df
from tillhouse.operators.changes import filter_newer_changes, diff_snapshots
from tillhouse.operators.merge import Delete, Insert, Update, merge_rows
from tillhouse.operators.soft_delete import (
    apply_classified_changes,
    classify_changes,
    merge_soft_delete,
    deduplicate_changes,
)
from tillhouse.operators.versions import merge_scd2

TABLE_SCHEMA = "id int, attribute_hash string, is_deleted boolean"
DIMENSION_SCHEMA = "id int, attribute_hash string, from_dt timestamp_ntz, to_dt timestamp_ntz, current_flag boolean"
MERGE_KEY = ["id"]


def minute(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2024, 1, 1, 0, offset)


def create_changes_df(spark, *rows: tuple):
    """Create a change log DataFrame from `(minute, change_seq, change_action, id, attribute_hash)` tuples."""
    schema = "batch_ts timestamp_ntz, change_seq bigint, change_action string, id int, attribute_hash string"
    changes_df = create_df(
        spark, schema, [(minute(offset), *rest) for offset, *rest in rows]
    )
    return changes_df.selectExpr(
        "*", "batch_ts AS effective_ts", "change_action = 'DELETE' AS is_deleted"
    )


def test_merge_applies_first_matching_clause_to_each_matched_row(spark):
    target_df = create_df(
        spark,
        "id int, n int, note string",
        [(1, 1, "a"), (1, 9, "b"), (2, 2, "c"), (3, 3, "d"), (None, 4, "e")],
    )
    source_df = create_df(
        spark, "id int, n int", [(1, 5), (2, None), (4, 6), (5, -1), (None, 7)]
    )
    clauses = [
        Delete(when="n > source.n"),
        Update({"n": "n + source.n"}, when="source.n > 0"),
    ]
    merged_df = merge_rows(
        target_df,
        source_df,
        MERGE_KEY,
        clauses,
        Insert({"n": "source.n"}, when="source.n > 0"),
    )
    assert bag(merged_df) == Counter(
        [
            (1, 6, "a"),
            (2, 2, "c"),
            (3, 3, "d"),
            (None, 4, "e"),
            (4, 6, None),
            (None, 7, None),
        ]
    )


def test_soft_delete_merge_and_change_classification(spark):
    target_df = create_df(
        spark,
        TABLE_SCHEMA,
        [
            (1, "a", False),
            (2, "a", False),
            (2, "b", False),
            (3, "a", True),
            (4, "a", False),
        ],
    )
    changes_df = create_changes_df(
        spark,
        (1, 1, "DELETE", 1, "ignored"),
        (2, 2, "DELETE", 1, "ignored"),
        (1, 3, "UPDATE", 2, "a"),
        (1, 4, "INSERT", 3, "a"),
        (1, 5, "DELETE", 4, "a"),
        (1, 5, "INSERT", 4, "a"),
        (1, 6, "INSERT", 5, "short-lived"),
        (1, 7, "DELETE", 5, "short-lived"),
        (1, 9, "UPDATE", 6, "first"),
        (2, 8, "UPDATE", 6, None),
        (3, 10, "DELETE", 6, "ignored"),
    )
    deduplicated_df = deduplicate_changes(changes_df, MERGE_KEY)
    expected = Counter(
        [
            (1, "a", True),
            (2, "a", False),
            (2, "a", False),
            (3, "a", False),
            (4, "a", False),
            (6, None, True),
        ]
    )
    assert bag(merge_soft_delete(target_df, deduplicated_df, MERGE_KEY)) == expected

    classified_df = classify_changes(target_df, deduplicated_df, MERGE_KEY)
    assert (
        bag(apply_classified_changes(target_df, classified_df, MERGE_KEY)) == expected
    )
    change_kinds = dict(classified_df.select("change_seq", "change_kind").collect())
    effective_changes = {
        1: "delete",
        3: "update",
        4: "revive",
        9: "insert",
        8: "update",
        10: "delete",
    }
    assert change_kinds == effective_changes | dict.fromkeys([2, 5, 7])


def test_scd2_merge_closes_and_opens_versions_across_batches(spark):
    existing = [
        (1, "a", None, None),
        (2, "a", None, None),
        (2, "b", None, None),
        (3, "a", None, 0),
    ]
    changes_df = create_changes_df(
        spark,
        (1, 1, "UPDATE", 1, "a"),
        (2, 2, "UPDATE", 1, "b"),
        (3, 3, "DELETE", 1, "b"),
        (4, 4, "INSERT", 1, "b"),
        (5, 5, "UPDATE", 1, "b"),
        (1, 6, "UPDATE", 2, "b"),
        (1, 7, "INSERT", 3, "a"),
        (1, 8, "DELETE", 4, "a"),
    )
    expected = [
        (1, "a", None, 2),
        (1, "b", 2, 3),
        (1, "b", 4, None),
        (2, "a", None, 1),
        (2, "b", None, None),
    ]
    expected += [(3, "a", None, 0), (3, "a", 1, None)]

    def to_scd2_rows(rows):
        return [
            (key, value, minute(start), minute(end), end is None)
            for key, value, start, end in rows
        ]

    assert bag(
        merge_scd2(
            create_df(spark, DIMENSION_SCHEMA, to_scd2_rows(existing)),
            changes_df,
            MERGE_KEY,
        )
    ) == Counter(to_scd2_rows(expected))


def test_filter_newer_changes_drops_redelivered_and_superseded_changes(spark):
    applied_df = create_changes_df(spark, (2, 5, "INSERT", 1, "a"))
    stale = [
        (2, 5, "INSERT", 1, "a"),
        (2, 5, "DELETE", 1, "a"),
        (1, 9, "UPDATE", 1, "a"),
    ]
    newer = [
        (2, 6, "UPDATE", 1, "a"),
        (3, 1, "UPDATE", 1, "a"),
        (1, 2, "UPDATE", 2, "a"),
    ]
    assert bag(
        filter_newer_changes(
            create_changes_df(spark, *stale, *newer), applied_df, MERGE_KEY
        )
    ) == bag(create_changes_df(spark, *newer))


def test_diff_snapshots_captures_inserts_updates_and_deletes(spark):
    old = [
        (1, "a"),
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, "same"),
        (None, "x"),
        (None, "kept"),
    ]
    new = [
        (1, "a"),
        (2, ""),
        (3, "same"),
        (4, "n"),
        (4, "n"),
        (None, "y"),
        (None, "kept"),
    ]
    changes = diff_snapshots(
        *(create_df(spark, "id int, text string", rows) for rows in (old, new)),
        MERGE_KEY
    ).collect()
    deleted, inserted = (
        Counter(row[2:] for row in changes if row.change_action == action)
        for action in ("DELETE", "INSERT")
    )
    assert (deleted, inserted) == (
        Counter(old) - Counter(new),
        Counter(new) - Counter(old),
    )
    assert {row.id for row in changes if row.is_update} == {2}
