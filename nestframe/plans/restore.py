"""From the document collections back to the registry tables, and what is lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.specs import SPECS, stored_schema

# The collection each table is rebuilt from, and the fields that have other names there.
SOURCES = {
    "departments": ("Departments", {"department_id": "_id"}),
    "students": ("Students", {"student_id": "_id"}),
    "courses": ("Courses", {"course_id": "_id", "credits": "credit"}),
    "instructors": ("Instructors", {"instructor_id": "_id"}),
    "enrollments": ("Enrollments", {"enrollment_id": "_id"}),
}


def registry_from_documents(documents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five registry tables by name, with their columns and types.

    Documents name departments without their ids. An id returns if one
    department only has the name; otherwise it is null, as is any column that
    the documents don't hold.
    """
    named = documents["Departments"].filter("name is not null").groupBy(F.col("name").alias("department"))
    ids = named.agg(F.min("_id").alias("department_id"), F.count("*").alias("__same")).filter("__same = 1").drop("__same")
    tables = {}
    for table, (collection, fields) in SOURCES.items():
        rows = documents[collection]
        if "department" in rows.columns:
            rows = rows.join(ids, "department", "left")
        columns = []
        for column in stored_schema(SPECS[table]):
            field = fields.get(column.name, column.name)
            value = F.col(field) if field in rows.columns else F.lit(None)
            columns.append(value.cast(column.dataType).alias(column.name))
        tables[table] = rows.select(columns)
    return tables


def restored_values(table: str, registry: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``table_name, column_name, total, restored``: how many values of each column are as they were, by key."""
    key, columns = SPECS[table].key, SPECS[table].column_names
    other = rebuilt.select(F.col(key).alias("__key"), F.struct(columns).alias("__rebuilt"))
    both = registry.select(columns).join(other, F.col(key) == F.col("__key"), "left")

    def same(column: str) -> F.Column:
        return F.count(F.when(F.col("__key").isNotNull() & F.col(column).eqNullSafe(F.col("__rebuilt")[column]), 1))

    counts = both.agg(F.count("*").alias("total"), F.array(*[F.struct(F.lit(c).alias("column_name"), same(c).alias("restored")) for c in columns]).alias("found"))
    return counts.select("total", F.inline("found")).select(F.lit(table).alias("table_name"), "column_name", "total", "restored")
