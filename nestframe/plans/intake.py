"""Checking and loading a raw CSV intake batch into the registry.

Every rule is a whole-batch query that returns violations
``(table_name, file_name, line_no, rule, column_name, row_key, value)``:

* ``fields``: a line whose field count differs from its header;
* ``type``: an integer field that is not an optional minus and digits within
  64 bits, or a date that is not a real ``dd-MM-yyyy`` date (``''`` included);
* ``length``: text over its declared length, trailing blanks excluded;
* ``key``: an empty key, a key on two or more lines of the same table, or a
  key already in the registry;
* ``reference``: an enrollment naming a student or course found neither in
  the registry nor among the batch's lines for that table.

Malformed lines are reported once, by the ``fields`` rule, and skipped by the
others. The loader appends tables parents first; a table with any violation
is rejected whole, writes nothing, and stops the run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestframe.functions.columns import date_from_text, integer_from_text
from nestframe.operators.relate import bounded_broadcast
from nestframe.sources.cache import cached
from nestframe.sources.intake import batch_of, parse_intake_lines
from nestframe.sources.tables import loaded_rows
from nestframe.specs import LOAD_ORDER, SPECS, stored_schema

REPORT_COLUMNS = ("table_name", "file_name", "line_no", "rule", "column_name", "row_key", "value")


def _report(df: DataFrame, rule: str, column, value) -> DataFrame:
    return df.select(
        "table_name",
        "file_name",
        "line_no",
        F.lit(rule).alias("rule"),
        (column if not isinstance(column, str) else F.lit(column)).cast("string").alias("column_name"),
        F.col("fields")[0].alias("row_key"),
        value.cast("string").alias("value"),
    )


def column_positions(spark: SparkSession) -> DataFrame:
    """The declared columns of every registry table, by position (a fixed table of a few rows)."""
    rows = [
        (spec.name, i, c.name, c.kind, c.max_length)
        for spec in LOAD_ORDER
        for i, c in enumerate(spec.columns)
    ]
    schema = "table_name string, pos int, column_name string, kind string, max_length int"
    return spark.createDataFrame(rows, schema)


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("malformed"))


def field_values(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """One row per field of a well-formed line, with its declared column."""
    flat = well_formed(parsed).select(
        "table_name", "file_name", "line_no", "fields", F.posexplode("fields").alias("pos", "value")
    )
    return flat.join(F.broadcast(column_positions(spark)), ["table_name", "pos"])


def malformed_lines(parsed: DataFrame) -> DataFrame:
    bad = parsed.filter(F.col("malformed"))
    return _report(bad, "fields", F.lit(None), F.col("line"))


def field_violations(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """Type and length violations of every field of the well-formed lines, in one pass."""
    f = field_values(spark, parsed)
    v = F.col("value")
    kind = F.col("kind")
    bad_type = ((kind == "int") & integer_from_text(v).isNull()) | ((kind == "date") & date_from_text(v).isNull())
    too_long = (kind == "text") & (F.length(F.rtrim(v)) > F.col("max_length"))
    rule = F.when(bad_type, F.lit("type")).when(too_long, F.lit("length"))
    flagged = f.withColumn("__rule", rule).filter(F.col("__rule").isNotNull())
    return flagged.select(
        "table_name",
        "file_name",
        "line_no",
        F.col("__rule").alias("rule"),
        F.col("column_name").cast("string").alias("column_name"),
        F.col("fields")[0].alias("row_key"),
        v.cast("string").alias("value"),
    )


def type_violations(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    return field_violations(spark, parsed).filter(F.col("rule") == "type")


def length_violations(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    return field_violations(spark, parsed).filter(F.col("rule") == "length")


def registry_keys(registry: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key``: the primary keys already in the registry tables."""
    parts = [
        registry[spec.name].select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("key"))
        for spec in LOAD_ORDER
        if spec.name in registry
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(parsed: DataFrame, registry: dict[str, DataFrame]) -> DataFrame:
    """Lines whose key is empty, repeated within the batch's table, or already registered."""
    ok = well_formed(parsed).withColumn("__key", F.col("fields")[0]).withColumn("__batch", batch_of(F.col("file_name")))
    repeats = (
        ok.groupBy("__batch", "table_name", "__key")
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") >= 2)
        .select("__batch", "table_name", "__key", F.lit(True).alias("__repeated"))
    )
    keyed = ok.withColumn("__int", integer_from_text(F.col("__key")))
    # The batch's keys pick out the registry keys they clash with: the
    # registry is scanned and filtered where it lies (the small batch side
    # can be broadcast) instead of all its keys being shuffled.
    wanted = bounded_broadcast(keyed.select("table_name", "__int").filter(F.col("__int").isNotNull()).distinct())
    known = (
        registry_keys(registry)
        .select("table_name", F.col("key").alias("__int"))
        .join(wanted, ["table_name", "__int"], "left_semi")
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    flagged = keyed.join(repeats, ["__batch", "table_name", "__key"], "left").join(known, ["table_name", "__int"], "left")
    bad = (F.col("__key") == "") | F.col("__repeated").isNotNull() | F.col("__known").isNotNull()
    flagged = flagged.filter(bad).withColumn("__colname", _key_name_of(F.col("table_name")))
    return _report(flagged, "key", F.col("__colname"), F.col("__key"))


def _key_name_of(table):
    expr = None
    for spec in LOAD_ORDER:
        expr = (F.when(table == spec.name, F.lit(spec.key)) if expr is None else expr.when(table == spec.name, F.lit(spec.key)))
    return expr


def batch_keys(parsed: DataFrame, table: str) -> DataFrame:
    """``__batch, key``: converted keys of a table's well-formed lines in each batch."""
    lines = well_formed(parsed).filter(F.col("table_name") == table)
    keys = lines.select(batch_of(F.col("file_name")).alias("__batch"), integer_from_text(F.col("fields")[0]).alias("key"))
    return keys.filter(F.col("key").isNotNull())


def reference_violations(parsed: DataFrame, registry: dict[str, DataFrame]) -> DataFrame:
    """Enrollment lines naming a student or course with no parent row in the registry or the batch."""
    lines = well_formed(parsed).filter(F.col("table_name") == "enrollments").withColumn(
        "__batch", batch_of(F.col("file_name"))
    )
    parts = []
    for pos, column, parent in ((1, "student_id", "students"), (2, "course_id", "courses")):
        refs = lines.withColumn("__text", F.col("fields")[pos]).withColumn("__ref", integer_from_text(F.col("__text")))
        refs = refs.filter(F.col("__ref").isNotNull())
        # Registry keys are kept only where the batch refers to them (a
        # semi-join driven by the batch side), before the anti-join.
        in_registry = (
            registry[parent]
            .select(F.col(SPECS[parent].key).alias("__ref"))
            .join(bounded_broadcast(refs.select("__ref").distinct()), "__ref", "left_semi")
            .distinct()
        )
        in_batch = batch_keys(parsed, parent).select("__batch", F.col("key").alias("__ref"))
        missing = refs.join(in_registry, "__ref", "left_anti").join(in_batch, ["__batch", "__ref"], "left_anti")
        parts.append(_report(missing, "reference", F.lit(column), F.col("__text")))
    return parts[0].unionByName(parts[1])


def violation_report(spark: SparkSession, parsed: DataFrame, registry: dict[str, DataFrame]) -> DataFrame:
    """Every violation of the batch, one row per line and rule (and column)."""
    return (
        malformed_lines(parsed)
        .unionByName(field_violations(spark, parsed))
        .unionByName(key_violations(parsed, registry))
        .unionByName(reference_violations(parsed, registry))
    )


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The well-formed lines of ``table`` as typed registry rows; empty text stays ``''``."""
    spec = SPECS[table]
    schema = stored_schema(spec)
    lines = well_formed(parsed).filter(F.col("table_name") == table)
    cols = []
    for i, c in enumerate(spec.columns):
        v = F.col("fields")[i]
        if c.kind == "int":
            out = integer_from_text(v)
        elif c.kind == "date":
            out = date_from_text(v, spec.date_pattern)
        else:
            out = v
        cols.append(out.cast(schema[c.name].dataType).alias(c.name))
    return lines.select(*cols)


@dataclass
class TableOutcome:
    table_name: str
    status: str
    rows_in: int
    rows_loaded: int


LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


def validated_load(
    spark: SparkSession,
    upload_lines: DataFrame,
    registry: dict[str, DataFrame],
    store: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the batch into ``store``, parents first, each table all-or-nothing.

    A table whose lines break any rule is rejected and nothing of it is
    written; the tables after it do not run, and tables loaded before it stay.
    Accepted rows are appended as Parquet below ``store/<table>``, where
    ``Registry`` finds them, and count as registered for later loads.

    Each table's rows are filed under a fingerprint of its lines. A rerun
    therefore skips tables already appended (status ``already_loaded``), while
    new or corrected files are loaded. A write that was cut off has no commit
    marker; it is ignored and written anew beside it. ``stop_after`` ends the
    run after that many tables, as a stopped job would.

    Returns ``table_name, status, rows_in, rows_loaded``.
    """
    with cached(parse_intake_lines(upload_lines)) as parsed:
        line = F.xxhash64("file_name", "line_no", "line").cast("decimal(20,0)")
        tables = parsed.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"), F.sum(line).alias("fingerprint"))
        batches = {r["table_name"]: (r["n"], f"{int(r['fingerprint']) % 2**64:016x}") for r in tables.collect()}
        current = dict(registry)
        outcomes: list[TableOutcome] = []
        stopped = False
        for i, spec in enumerate(LOAD_ORDER):
            name = spec.name
            rows_in, batch = batches.get(name, (0, ""))
            if stopped or (stop_after is not None and i >= stop_after):
                outcomes.append(TableOutcome(name, "not_run", rows_in, 0))
                continue
            _add(current, name, loaded_rows(spark, store, name))
            if not rows_in:
                outcomes.append(TableOutcome(name, "loaded", 0, 0))
                continue
            appended = loaded_rows(spark, store, name, batch)
            if appended is not None:
                outcomes.append(TableOutcome(name, "already_loaded", rows_in, appended.count()))
                continue
            mine = parsed.filter(F.col("table_name") == name)
            if not _table_violations(spark, mine, current, name).isEmpty():
                outcomes.append(TableOutcome(name, "rejected", rows_in, 0))
                stopped = True
                continue
            typed_rows(mine, name).write.parquet(f"{store}/{name}/batch={batch}/attempt={uuid.uuid4().hex}")
            written = loaded_rows(spark, store, name, batch)
            _add(current, name, written)
            outcomes.append(TableOutcome(name, "loaded", rows_in, written.count()))
        return spark.createDataFrame([tuple(vars(o).values()) for o in outcomes], LOAD_REPORT_SCHEMA)


def _add(tables: dict[str, DataFrame], name: str, rows: DataFrame | None) -> None:
    if rows is not None:
        tables[name] = tables[name].unionByName(rows) if name in tables else rows


def repeated_keys(parsed: DataFrame) -> DataFrame:
    """Lines whose key is on another line of the same table, in whatever folder and spelling (``7`` and ``07``)."""
    keyed = well_formed(parsed).withColumn("__int", integer_from_text(F.col("fields")[0]))
    repeats = keyed.groupBy("table_name", "__int").count().filter("count > 1").drop("count")
    lines = keyed.join(repeats, ["table_name", "__int"], "left_semi")
    return _report(lines, "key", _key_name_of(F.col("table_name")), F.col("fields")[0])


def unstorable_values(parsed: DataFrame, name: str) -> DataFrame:
    """Integers of table ``name`` that are too large for their registry column."""
    schema = stored_schema(SPECS[name])
    values = [
        F.when(integer_from_text(F.col("fields")[i]).try_cast(schema[c.name].dataType).isNull(), F.struct(F.lit(c.name).alias("name"), F.col("fields")[i].alias("value")))
        for i, c in enumerate(SPECS[name].columns)
        if c.kind == "int"
    ]
    flagged = well_formed(parsed).withColumn("__bad", F.coalesce(*values)).filter(F.col("__bad").isNotNull())
    return _report(flagged, "type", F.col("__bad.name"), F.col("__bad.value"))


def _table_violations(spark: SparkSession, mine: DataFrame, registry: dict[str, DataFrame], name: str) -> DataFrame:
    out = (
        malformed_lines(mine)
        .unionByName(field_violations(spark, mine))
        .unionByName(unstorable_values(mine, name))
        .unionByName(key_violations(mine, registry))
        .unionByName(repeated_keys(mine))
    )
    if name == "enrollments":
        # Parents loaded earlier in this run are already part of ``registry``.
        out = out.unionByName(reference_violations(mine, registry))
    return out
