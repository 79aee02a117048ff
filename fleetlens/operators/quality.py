"""Data-quality checks.

A check returns its violations; it passes when there are none. ``audit``
runs a list of declared checks and returns one report row per check, from one
query that scans each table once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
REFERENCES = "references"
UNIQUE_TOGETHER = "unique_together"
EXPRESSION = "expression"
# Checks that look at one row at a time.
ROW_RULES = (NOT_NULL, ACCEPTED_VALUES, EXPRESSION)


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL, all columns kept."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value of ``col`` found in more than one row, with its count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Each non-NULL value of ``col`` outside ``values`` (exact match), with its count."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def references(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``key`` (one row each)."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )
    return orphans.select(F.col(col).alias("from_field"))


def unique_together(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each combination of ``cols`` found in more than one row (NULLs equal)."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def holds(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows where ``expression`` is false; NULL counts as passing."""
    cond = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~cond)


@dataclass(frozen=True)
class Check:
    """One declared check.

    ``target`` is the column (or SQL expression for EXPRESSION checks); for
    UNIQUE_TOGETHER it is a comma-separated column list. ``values`` holds
    the accepted values, or ``(parent_table, parent_key)`` for REFERENCES.
    """

    table: str
    kind: str
    target: str
    values: tuple = ()
    severity: str = "error"
    declared: str | None = None  # the target as declared, before run values were filled in

    @property
    def check_id(self) -> str:
        return f"{self.table}:{self.kind}:{self.declared or self.target}"


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_kind", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("violations", T.LongType()),
    ]
)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def _row_rule_failure(check: Check) -> str:
    """SQL condition that is true on a failing row (never NULL)."""
    if check.kind == NOT_NULL:
        return f"{_ident(check.target)} IS NULL"
    if check.kind == ACCEPTED_VALUES:
        col = _ident(check.target)
        values = ", ".join(_literal(v) for v in check.values)
        return f"{col} IS NOT NULL AND {col} NOT IN ({values})"
    if check.kind == EXPRESSION:
        return f"coalesce(NOT ({check.target}), false)"
    raise ValueError(check.kind)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    """Union many same-shaped frames as a balanced tree.

    Chaining hundreds of unions one by one re-analyses an ever deeper plan
    at every step; pairing them keeps planning time near linear.
    """
    while len(parts) > 1:
        paired = [a.union(b) for a, b in zip(parts[0::2], parts[1::2])]
        if len(parts) % 2:
            paired.append(parts[-1])
        parts = paired
    return parts[0]


def row_rule_counts(checks: Sequence[Check]) -> list[Column]:
    """One count of failing rows per not-null, accepted-value or expression check."""
    return [F.expr(f"count_if({_row_rule_failure(c)}) AS c{i}") for i, c in enumerate(checks)]


def write_counted(df: DataFrame, checks: Sequence[Check], write: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, dict[str, int]]:
    """Write a table and count its row rules' failures on the way.

    Returns what ``write`` returns and the violations per check id. The counts
    are taken as the rows pass, so the table is not scanned again for them.
    """
    rules = [c for c in checks if c.kind in ROW_RULES]
    if not rules:
        return write(df), {}
    seen = Observation()
    written = write(df.observe(seen, *row_rule_counts(rules)))
    return written, {c.check_id: seen.get[f"c{i}"] for i, c in enumerate(rules)}


def _entry(number: int, columns: Sequence[str] = (), parent: bool = False) -> str:
    """What a row adds to a check: the check's number and the row's key, as parent or not."""
    key = ", ".join(f"CAST({_ident(name)} AS STRING)" for name in columns)
    return f"named_struct('check', {number}, 'key', CAST(array({key}) AS ARRAY<STRING>), 'parent', {str(parent).lower()})"


def _entries(checks: Mapping[int, Check]) -> dict[str, list[str]]:
    """By table, the SQL of all that one of its rows adds to the numbered checks (NULL: nothing)."""
    found: dict[str, list[str]] = {}
    for i, c in checks.items():
        columns = c.target.split(",") if c.kind == UNIQUE_TOGETHER else [c.target]
        if c.kind in ROW_RULES:
            entry = f"CASE WHEN {_row_rule_failure(c)} THEN {_entry(i)} END"
        elif c.kind == UNIQUE_TOGETHER:
            entry = _entry(i, columns)
        else:
            entry = f"CASE WHEN {_ident(c.target)} IS NOT NULL THEN {_entry(i, columns)} END"
        found.setdefault(c.table, []).append(entry)
        if c.kind == REFERENCES:
            table, key = c.values
            found.setdefault(table, []).append(f"CASE WHEN {_ident(key)} IS NOT NULL THEN {_entry(i, [key], parent=True)} END")
    return found


def _violations(tables: Mapping[str, DataFrame], checks: Mapping[int, Check]) -> DataFrame:
    """The violations of each numbered check (check, violations), from one scan per table.

    A row rule counts its failing rows and a reference the rows whose key no
    parent has. A uniqueness check counts each repeated value or combination
    once; NULL counts as a value in combinations only. Rows are counted
    map-side, so a key held by a third of the rows is a few rows in the shuffle.
    """
    parts = [tables[name].selectExpr(f"inline(array_compact(array({', '.join(own)})))") for name, own in _entries(checks).items()]
    keys = _union_all(parts).groupBy("check", "key").agg(F.expr("count_if(NOT parent) AS n"), F.expr("bool_or(parent) AS known"))
    repeats = F.col("check").isin([i for i, c in checks.items() if c.kind in (UNIQUE, UNIQUE_TOGETHER)])
    failed = F.when(repeats, (F.col("n") > 1).cast("long")).when(~F.col("known"), F.col("n")).otherwise(0)
    return keys.groupBy("check").agg(F.sum(failed).alias("violations"))


def checked_columns(table: str, columns: Sequence[str], checks: Sequence[Check]) -> list[str]:
    """Those of a table's columns that the checks read, as child or parent."""
    used = [c.target for c in checks if c.table == table]
    used += [c.values[1] for c in checks if c.kind == REFERENCES and c.values[0] == table]
    words = set(re.findall(r"\w+", " ".join(used)))
    return [c for c in columns if c in words]


def audit(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check], counted: Mapping[str, int] | None = None
) -> DataFrame:
    """Violation count, severity and status of every check.

    Violations are failing rows for row rules and reference checks, and
    repeated values or combinations for uniqueness checks. Status is
    ``pass`` with no violations, else ``fail`` (severity error) or ``warn``.
    ``counted`` has the violations of checks that were counted before, which
    need no scan.

    All checks share one query, which scans each table once. Every further scan
    or query costs memory in the session's own process, however small the
    tables are.
    """
    violations = dict(counted or {})
    own = {i: c for i, c in enumerate(checks) if c.check_id not in violations}
    if own:
        violations.update((checks[row["check"]].check_id, row["violations"]) for row in _violations(tables, own).collect())
    rows = [(c.check_id, c.table, c.kind, c.declared or c.target, c.severity, violations.get(c.check_id, 0)) for c in checks]
    return spark.createDataFrame(rows, REPORT_SCHEMA).withColumn(
        "status",
        F.when(F.col("violations") == 0, "pass")
        .when(F.col("severity") == "warn", "warn")
        .otherwise("fail"),
    )
