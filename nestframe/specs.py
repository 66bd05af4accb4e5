"""Table specifications of the university registry.

A spec names each column with its declared type and, for text, its maximum
length; the first column is the primary key. The integrity checks, the intake
loader and the document builders all read these specs, so the constraints live
in one place rather than inside a database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # "int", "text" or "date"
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "int":
            return T.LongType()
        if self.kind == "date":
            return T.DateType()
        return T.StringType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    # Foreign keys as (column, parent table, parent key).
    references: tuple[tuple[str, str, str], ...] = field(default=())
    # Day-first date text, as the intake files write dates.
    date_pattern: str = "dd-MM-yyyy"

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


# The five registry tables: names, email and course names hold at most 100
# characters and a grade one; ids and credits are integers; enrollments point
# at students and courses.
DEPARTMENTS = TableSpec(
    "departments",
    (Column("department_id", "int"), Column("name", "text", 100)),
)
STUDENTS = TableSpec(
    "students",
    (
        Column("student_id", "int"),
        Column("name", "text", 100),
        Column("department_id", "int"),
        Column("email", "text", 100),
    ),
)
COURSES = TableSpec(
    "courses",
    (
        Column("course_id", "int"),
        Column("name", "text", 100),
        Column("department_id", "int"),
        Column("credits", "int"),
    ),
)
INSTRUCTORS = TableSpec(
    "instructors",
    (
        Column("instructor_id", "int"),
        Column("name", "text", 100),
        Column("department_id", "int"),
        Column("email", "text", 100),
    ),
)
ENROLLMENTS = TableSpec(
    "enrollments",
    (
        Column("enrollment_id", "int"),
        Column("student_id", "int"),
        Column("course_id", "int"),
        Column("grade", "text", 1),
        Column("enrollment_date", "date"),
    ),
    references=(("student_id", "students", "student_id"), ("course_id", "courses", "course_id")),
)

# Parents first: the order in which tables load and in which a rejected table
# stops the rest.
LOAD_ORDER: tuple[TableSpec, ...] = (DEPARTMENTS, STUDENTS, COURSES, INSTRUCTORS, ENROLLMENTS)
SPECS: dict[str, TableSpec] = {s.name: s for s in LOAD_ORDER}

# Credits are stored as a 32-bit integer in the registry.
STORED_TYPES: dict[tuple[str, str], T.DataType] = {("courses", "credits"): T.IntegerType()}


def stored_schema(spec: TableSpec) -> T.StructType:
    """The schema of the stored registry table (credits narrow to INT)."""
    return T.StructType(
        [
            T.StructField(c.name, STORED_TYPES.get((spec.name, c.name), c.spark_type), True)
            for c in spec.columns
        ]
    )
