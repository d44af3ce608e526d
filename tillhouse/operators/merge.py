"""MERGE for plain DataFrames: conditional update, delete and insert.

Conditions and values are SQL expressions. Target columns go by their plain names, and the columns
of the source row by `source.<name>`.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.joins import lookup_join, not_matching
from tillhouse.session import checkpoint


@dataclass(frozen=True)
class Update:
    """Set some columns of a matched target row."""

    values: Mapping[str, str]
    when: str = "true"


@dataclass(frozen=True)
class Delete:
    """Remove a matched target row."""

    when: str = "true"


@dataclass(frozen=True)
class Insert:
    """Add a row for an unmatched source row. It has the source's key; other unlisted columns are null."""

    values: Mapping[str, str]
    when: str = "true"


def from_source(columns: Iterable[str]) -> dict[str, str]:
    """Values that copy the source's columns of the same names."""
    return {column: f"source.{column}" for column in columns}


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    on: list[str],
    matched: Sequence[Update | Delete] = (),
    not_matched: Insert | None = None,
) -> DataFrame:
    """The target after merging in `source`, which must hold at most one row per key.

    The first clause whose condition holds applies, to every target row of the key. Null keys match
    nothing. The target is only ever the streamed side of a join, so it is not shuffled while the
    source is small, and a key that the target repeats very often is split like any skewed key.
    """
    source = source.selectExpr(*on, "struct(*) AS source")
    if not_matched is None:
        return _apply_matched(target, source, on, matched)
    source = checkpoint(source)
    found = lookup_join(target.selectExpr(*on), source.selectExpr(*on), on, "left_semi")
    values = {**from_source(on), **not_matched.values}
    new = not_matching(source, found, on).filter(not_matched.when)
    inserted = new.selectExpr(
        *(f"{value} AS {column}" for column, value in values.items())
    )
    return _apply_matched(target, source, on, matched).unionByName(
        inserted, allowMissingColumns=True
    )


def _apply_matched(
    target: DataFrame,
    source: DataFrame,
    on: list[str],
    clauses: Sequence[Update | Delete],
) -> DataFrame:
    choice = "CASE WHEN source IS NULL THEN -1"
    survives = "true"
    values = {column: column for column in target.columns}
    for number, clause in enumerate(clauses):
        choice += f" WHEN {clause.when} THEN {number}"
        if isinstance(clause, Delete):
            survives += f" AND _clause <> {number}"
        else:
            values |= {
                name: f"IF(_clause = {number}, {new}, {values[name]})"
                for name, new in clause.values.items()
            }
    rows = (
        lookup_join(target, source, on)
        .selectExpr("*", f"{choice} ELSE -1 END AS _clause")
        .filter(survives)
    )
    return rows.selectExpr(
        *(f"{value} AS {column}" for column, value in values.items())
    )
