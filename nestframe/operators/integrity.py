"""Table-wide integrity checks.

A relational database enforces types, lengths and keys row by row on insert;
here each rule is one query over the whole table that returns its violations
as rows ``(table_name, rule, column_name, row_key, value)``, so a load can be
judged before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.functions.columns import date_from_text, integer_from_text
from nestframe.specs import TableSpec

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key", "value")


def _violation(table: str, rule: str, column: str | None, key, value) -> list:
    return [
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).cast("string").alias("column_name"),
        key.cast("string").alias("row_key"),
        value.cast("string").alias("value"),
    ]


def coerce_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed columns of ``spec`` from text columns, plus ``violations``.

    Integers take an optional minus and digits within 64 bits, dates a real
    calendar date in the spec's pattern. A value that is present but does not
    convert (the empty string included) is a violation; null stays null.
    """
    typed, problems = [], []
    key = F.col(spec.key)
    for c in spec.columns:
        src = F.col(c.name)
        if c.kind == "int":
            out = integer_from_text(src)
        elif c.kind == "date":
            out = date_from_text(src, spec.date_pattern)
        else:
            out = src
        typed.append(out.alias(c.name))
        if c.kind in ("int", "date"):
            problems.append(
                F.when(src.isNotNull() & out.isNull(), F.struct(*_violation(spec.name, "type", c.name, key, src)))
            )
    violations = F.filter(F.array(*problems), lambda v: v.isNotNull()) if problems else F.array()
    return df.select(*typed, violations.alias("violations"))


def check_lengths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Text values longer than their declared length, trailing blanks excluded."""
    parts = [
        df.filter(F.length(F.rtrim(F.col(c.name))) > c.max_length).select(
            *_violation(spec.name, "length", c.name, F.col(spec.key), F.col(c.name))
        )
        for c in spec.columns
        if c.kind == "text" and c.max_length
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(df: DataFrame, spec: TableSpec, existing: DataFrame | None = None) -> DataFrame:
    """Null keys, keys held by two or more rows (each row reported), and keys already in ``existing``."""
    key = spec.key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    flagged = df.join(counts, key, "left").filter(F.col(key).isNull() | (F.col("__n") > 1))
    out = flagged.select(*_violation(spec.name, "key", key, F.col(key), F.col(key)))
    if existing is not None:
        clash = df.join(existing.select(key), key, "left_semi")
        out = out.unionByName(clash.select(*_violation(spec.name, "key", key, F.col(key), F.col(key))))
    return out


def check_foreign_key(child: DataFrame, spec: TableSpec, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-null references in ``child[fk]`` with no ``parent[pk]``."""
    refs = child.filter(F.col(fk).isNotNull())
    missing = refs.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
    return missing.select(*_violation(spec.name, "reference", fk, F.col(spec.key), F.col(fk)))
