"""Table constraints: not null, range, unique and foreign key. Validation returns the violating rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import epoch_seconds
from trovemart.operators.frames import union_all
from trovemart.operators.sizes import fits_broadcast
from trovemart.operators.skew import lookup_join

ReadTable = Callable[[Any], DataFrame]


class ConstraintViolation(ValueError):
    """Raised when data about to be published violates a constraint."""


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint. ``broken`` is a SQL predicate that is true for violating rows."""

    column: str
    name: str
    broken: str
    needs_all_rows = compares_rows = False


@dataclass(frozen=True)
class TableRule:
    """A constraint that spans multiple rows or tables.

    ``offenders`` takes the DataFrame and a function that reads other tables, and returns the violating rows. An
    optional ``occurrences`` column in its result gives the violation count per row (default one). On a subset of
    the table, a rule with ``needs_all_rows`` can report false positives, and one with ``compares_rows`` can miss
    violations.
    """

    column: str
    name: str
    offenders: Callable[[DataFrame, ReadTable], DataFrame]
    needs_all_rows: bool = False
    compares_rows: bool = False


Rule = RowRule | TableRule


def not_null(column: str) -> Rule:
    """Require ``column`` to be non-null."""
    return RowRule(column, "null", f"`{column}` IS NULL")


def in_range(column: str, min_value: int, max_value: int) -> Rule:
    """Require ``column`` to be between ``min_value`` and ``max_value``, inclusive."""
    return RowRule(
        column, "range", f"`{column}` NOT BETWEEN {min_value} AND {max_value}"
    )


def unique(*columns: str, step: int | None = None) -> Rule:
    """Require ``columns`` to form a unique key. Each row beyond the first for a key counts as one violation.

    If the last column usually increases by ``step`` per row (in seconds for timestamps), consecutive values are
    checked in bulk using bitmaps. Individual rows are then shuffled only to identify the duplicates.
    """

    def find_duplicates(df: DataFrame, _: ReadTable) -> DataFrame:
        if step and not fits_broadcast(df) and _is_provably_unique(df, columns, step):
            df = df.filter("false")
        return (
            df.groupBy(*columns)
            .agg(F.expr("count(*) - 1 AS occurrences"))
            .filter("occurrences > 0")
        )

    return TableRule(", ".join(columns), "repeat", find_duplicates, compares_rows=True)


def foreign_key(
    column: str, parent: Any, parent_key: str | None = None, whole_rows: bool = False
) -> Rule:
    """Require non-null values of ``column`` to exist in ``parent_key`` (default: same name) of table ``parent``.

    Reports only the orphaned values, which is cheap, or the full rows if ``whole_rows`` is set.
    """

    def find_orphans(df: DataFrame, read_table: ReadTable) -> DataFrame:
        parent_keys_df = read_table(parent).select(parent_key or column).toDF(column)
        non_null_df = df.filter(f"`{column}` IS NOT NULL")
        return lookup_join(
            non_null_df if whole_rows else non_null_df.select(column),
            parent_keys_df,
            column,
            "left_anti",
        )

    return TableRule(column, "dangling", find_orphans)


def violations(
    table_name: str, df: DataFrame, rules: Sequence[Rule], read_table: ReadTable
) -> DataFrame:
    """Return ``table_name, column_name, rule, occurrences, record`` for each violating row, once per rule.

    ``record`` holds the row as JSON. All row-level rules are evaluated in a single scan.
    """
    violation_dfs = []
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    if row_rules:
        invalid_df = df.filter(" OR ".join(f"({rule.broken})" for rule in row_rules))
        labels = ", ".join(
            f"CASE WHEN {rule.broken} THEN struct({', '.join(_rule_label_exprs(rule))}) END"
            for rule in row_rules
        )
        violation_dfs.append(
            invalid_df.selectExpr(
                f"inline(array_compact(array({labels})))",
                *_violation_detail_exprs(invalid_df),
            )
        )
    for rule in rules:
        if isinstance(rule, TableRule):
            invalid_df = rule.offenders(df, read_table)
            violation_dfs.append(
                invalid_df.selectExpr(
                    *_rule_label_exprs(rule), *_violation_detail_exprs(invalid_df)
                )
            )
    return union_all(violation_dfs).selectExpr(f"'{table_name}' AS table_name", "*")


def raise_on_violations(violation_dfs: Sequence[DataFrame]) -> None:
    """Raise :class:`ConstraintViolation` listing each failed rule if any :func:`violations` result is non-empty."""
    totals = (
        violation_dfs
        and union_all(violation_dfs)
        .groupBy("table_name", "column_name", "rule")
        .sum("occurrences")
        .collect()
    )
    if totals:
        raise ConstraintViolation(
            "; ".join(
                f"{table}({column}): {count} x {rule}"
                for table, column, rule, count in sorted(totals)
            )
        )


def _is_provably_unique(df: DataFrame, columns: Sequence[str], step: int) -> bool:
    """Check uniqueness using one bitmap per 64 steps. Duplicates set the same bit, leaving fewer set bits than rows."""
    *group_cols, last_col = columns
    value = (
        epoch_seconds(F.col(last_col))
        if dict(df.dtypes)[last_col] == "timestamp_ntz"
        else F.col(last_col)
    )
    phase_df = df.select(
        *group_cols, value.alias("_value"), F.pmod(value, F.lit(step)).alias("_phase")
    )
    numbered_df = phase_df.selectExpr(
        *group_cols, "_phase", f"(_value - _phase) div {step} AS _number"
    )
    bit_count_sql = "nvl(bit_count(bit_or(shiftleft(1L, int(_number & 63)))), 0)"
    buckets_df = numbered_df.groupBy(
        *group_cols, "_phase", F.shiftright("_number", 6)
    ).agg(F.expr(f"count(*) > {bit_count_sql} AS _clash"))
    return buckets_df.filter("_clash").isEmpty()


def _rule_label_exprs(rule: Rule) -> list[str]:
    return [f"'{rule.column}' AS column_name", f"'{rule.name}' AS rule"]


def _violation_detail_exprs(invalid_df: DataFrame) -> list[str]:
    occurrences = "occurrences" if "occurrences" in invalid_df.columns else "1L"
    record_fields = ", ".join(
        f"`{name}`" for name in invalid_df.columns if name != "occurrences"
    )
    return [
        f"{occurrences} AS occurrences",
        f"to_json(struct({record_fields})) AS record",
    ]
