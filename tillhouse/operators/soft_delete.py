"""Merge operators for soft-delete tables, which flag deleted rows instead of removing them.

These operators take deduplicated changes: rows with the table's columns, including `is_deleted`, at
most one per key and `effective_ts`. Any number of batches is applied in a single pass, with the same
result as applying them sequentially.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.changes import ARRIVAL_ORDER_EXPR, has_key, get_latest_changes
from tillhouse.operators.joins import flag_matching, matching
from tillhouse.operators.merge import Insert, Update, from_source, merge_rows

_CHANGE_KIND_EXPR = """CASE
    WHEN is_deleted THEN IF(_was_live, 'delete', NULL)
    WHEN _was_live THEN IF(_values <=> _previous, NULL, 'update')
    WHEN _existed THEN 'revive'
    ELSE 'insert'
END"""


def live(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_deleted")


def deduplicate_changes(changes_df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the latest change per key and batch."""
    return get_latest_changes(changes_df, [*key, "effective_ts"])


def merge_soft_delete(
    target_df: DataFrame, changes_df: DataFrame, key: list[str], *, insert: bool = True
) -> DataFrame:
    """Return `target_df` with the changes applied.

    A delete flags every row for its key and preserves their values. Any other change updates those rows or,
    with `insert`, inserts a row if none exists. Columns missing from `changes_df` are left unchanged.
    """
    columns = [
        column
        for column in _value_columns(target_df, key)
        if column in changes_df.columns
    ]
    final_state_df = _get_final_state(changes_df, key, columns)
    has_upsert = "source.last_values IS NOT NULL"
    flag_assignment = from_source(["is_deleted"])
    assignments = {
        column: f"source.last_values.{column}" for column in columns
    } | flag_assignment
    clauses = [Update(assignments, when=has_upsert), Update(flag_assignment)]
    return merge_rows(
        target_df,
        final_state_df,
        key,
        clauses,
        Insert(assignments, when=has_upsert) if insert else None,
    )


def replay_soft_delete(
    target_df: DataFrame, changes_df: DataFrame, key: list[str]
) -> DataFrame:
    """Apply `merge_soft_delete` to a target holding only the changed keys, in one plan with no materialization."""
    final_state_df = _get_final_state(changes_df, key, _value_columns(target_df, key))
    # The merge reads only changes with a key. Using the same filter lets both branches reuse the final-state shuffles.
    # An anti join would prevent that reuse: Spark pushes it below the aggregate when the target is small.
    inserts_df = flag_matching(final_state_df, target_df, key, "_is_stored").filter(
        has_key(key)
    )
    inserts_df = inserts_df.filter("NOT _is_stored AND last_values IS NOT NULL")
    updated_df = merge_soft_delete(target_df, changes_df, key, insert=False)
    return updated_df.unionByName(
        inserts_df.select(*key, "last_values.*", "is_deleted")
    )


def classify_changes(
    target_df: DataFrame, changes_df: DataFrame, key: list[str]
) -> DataFrame:
    """Add a `change_kind` column describing each change's effect on `target_df`.

    `change_kind` is 'insert', 'update', 'delete', 'revive', or null for a no-op.

    A key's existing rows are aggregated into one row that sorts before its changes. The window therefore
    holds at most one row per batch, regardless of how many duplicates or changes the key has.
    """
    values_expr = f"struct({', '.join(_value_columns(target_df, key))})"
    # Conflicting rows for a key have no common values, so any upsert modifies at least one of them.
    common_values = F.expr(
        f"IF(min({values_expr}) = max({values_expr}), min({values_expr}), NULL) AS _values"
    )
    existing_by_key = matching(target_df, changes_df, key).groupBy(*key)
    initial_df = existing_by_key.agg(
        common_values, F.expr("bool_and(is_deleted) AS is_deleted")
    )
    history_df = changes_df.selectExpr("*", f"{values_expr} AS _values").unionByName(
        initial_df, allowMissingColumns=True
    )

    key_window = Window.partitionBy(*key).orderBy(F.asc_nulls_first("effective_ts"))
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    with_previous_df = history_df.withColumns(
        {
            "_previous": F.lag("_values").over(key_window),
            "_was_live": F.expr("lag(NOT is_deleted)").over(key_window),
            "_existed": F.expr("bool_or(effective_ts IS NULL OR NOT is_deleted)").over(
                preceding_window
            ),
        }
    )
    change_rows_df = with_previous_df.filter("effective_ts IS NOT NULL")
    return change_rows_df.selectExpr(
        *changes_df.columns, f"{_CHANGE_KIND_EXPR} AS change_kind"
    )


def drop_noop_changes(classified_df: DataFrame) -> DataFrame:
    """Keep only the classified changes that modify the table."""
    return classified_df.filter("change_kind IS NOT NULL")


def apply_classified_changes(
    target_df: DataFrame, classified_df: DataFrame, key: list[str]
) -> DataFrame:
    """Run `merge_soft_delete` on changes classified against `target_df`, using `change_kind` to identify new keys."""
    inserts_df = classified_df.filter("change_kind = 'insert'").selectExpr(
        *target_df.columns
    )
    return merge_soft_delete(
        target_df.unionByName(inserts_df),
        classified_df.filter("change_kind <> 'insert'"),
        key,
        insert=False,
    )


def _get_final_state(
    changes_df: DataFrame, key: list[str], columns: list[str]
) -> DataFrame:
    """Return each key's latest upserted values (`last_values`), if any, and its final `is_deleted` flag."""
    return changes_df.groupBy(*key).agg(
        F.expr(
            f"max_by(struct({', '.join(columns)}), {ARRIVAL_ORDER_EXPR}) FILTER (WHERE NOT is_deleted) AS last_values"
        ),
        F.expr(f"max_by(is_deleted, {ARRIVAL_ORDER_EXPR}) AS is_deleted"),
    )


def _value_columns(df: DataFrame, key: list[str]) -> list[str]:
    return [column for column in df.columns if column not in (*key, "is_deleted")]
