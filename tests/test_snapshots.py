"""Monthly snapshots, tables rebuilt from documents, and erased personal data."""

from datetime import date, datetime

import pytest

from nestframe import jobs
from nestframe.plans.documents import build_collections
from nestframe.plans.restore import registry_from_documents, restored_values
from tests.fixtures import ENROLLMENTS, edge

CHANGES = f"change_id bigint, op string, {ENROLLMENTS}, changed_at timestamp_ntz, arrived_at timestamp_ntz"
SNAPSHOTS = f"month date, {ENROLLMENTS}"


def tables_at(path, tables):
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_snapshots_of_an_empty_feed(spark, tmp_path):
    base = tables_at(tmp_path, {"enrollments": edge(spark)["enrollments"], "enrollment_changes": spark.createDataFrame([], CHANGES)})
    assert jobs.monthly_enrollment_snapshots(spark, base).isEmpty()


def test_rebuilt_tables(spark):
    """Two departments are called Bio; one student and one instructor name departments that don't exist."""
    tables = edge(spark)
    rebuilt = registry_from_documents(build_collections(**tables))
    lost = {}
    for name, table in tables.items():
        assert rebuilt[name].schema.simpleString() == table.schema.simpleString()
        for _, column, total, restored in restored_values(name, table, rebuilt[name]).collect():
            assert total == table.count()
            if restored != total:
                lost[name, column] = total - restored
    assert lost == {("students", "department_id"): 2, ("courses", "department_id"): 2, ("instructors", "department_id"): 2}
    assert restored_values("courses", tables["courses"], rebuilt["courses"].filter("course_id != 10")).agg({"restored": "max"}).first()[0] == 5
