"""Reading the registry tables from a folder of Parquet files.

A registry folder holds one ``<table>.parquet`` per table. Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nestframe.specs import SPECS, stored_schema

REGISTRY_TABLES = (
    "departments",
    "students",
    "courses",
    "instructors",
    "enrollments",
    "core_requirements",
    "upload_lines",
    "enrollment_changes",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One registry table from ``base``."""
    return spark.read.parquet(table_path(base, name))


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write was finished."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(str(status.getPath().getParent()) for status in found or [])


def loaded_rows(spark: SparkSession, store: str, name: str, batch: str = "*") -> DataFrame | None:
    """The rows of a registry table that intake loads appended to ``store``; None if there are none."""
    folders = finished_writes(spark, f"{store}/{name}/batch={batch}/attempt=*")
    return spark.read.schema(stored_schema(SPECS[name])).parquet(*folders) if folders else None


class Registry:
    """Lazy handles on the registry tables of one folder, with the rows that intake loads appended to ``store``."""

    def __init__(self, spark: SparkSession, base: str, store: str | None = None):
        self.spark = spark
        self.base = base
        self.store = store

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    def _read(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.base, name)
        appended = loaded_rows(self.spark, self.store, name) if self.store and name in SPECS else None
        return rows if appended is None else rows.unionByName(appended)

    @cached_property
    def departments(self) -> DataFrame:
        return self._read("departments")

    @cached_property
    def students(self) -> DataFrame:
        return self._read("students")

    @cached_property
    def courses(self) -> DataFrame:
        return self._read("courses")

    @cached_property
    def instructors(self) -> DataFrame:
        return self._read("instructors")

    @cached_property
    def enrollments(self) -> DataFrame:
        return self._read("enrollments")

    @cached_property
    def core_requirements(self) -> DataFrame:
        return self._read("core_requirements")

    @cached_property
    def upload_lines(self) -> DataFrame:
        return self._read("upload_lines")

    @cached_property
    def enrollment_changes(self) -> DataFrame:
        return self._read("enrollment_changes")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def relational(self) -> dict[str, DataFrame]:
        """The five relational tables by name: departments, students, courses, instructors, enrollments."""
        return {n: self.table(n) for n in ("departments", "students", "courses", "instructors", "enrollments")}
