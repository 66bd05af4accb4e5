"""Runnable jobs: each takes a SparkSession and a registry folder and returns a DataFrame.

A registry folder holds one Parquet file per table (``departments.parquet``,
``students.parquet`` and so on). Jobs with parameters use the defaults a
registry office asks for most; the plan functions they call take any value.
Jobs that write (collections, layouts, stream sinks) write below the shared
folder named by ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from nestframe.operators import graph as G
from nestframe.plans import analytics as A
from nestframe.plans import audit as AU
from nestframe.plans import changes as C
from nestframe.plans import documents as D
from nestframe.plans import erasure as ER
from nestframe.plans import estimates as E
from nestframe.plans import forecast as FC
from nestframe.plans import intake as I
from nestframe.plans import learning as L
from nestframe.plans import leniency as LE
from nestframe.plans import migration as M
from nestframe.plans import progress as P
from nestframe.plans import queries as Q
from nestframe.plans import reach as R
from nestframe.plans import restore as RS
from nestframe.plans import row_load as RL
from nestframe.plans import timetable as T
from nestframe.session import Steps, ensure_checkpoint_dir, fresh_work_dir
from nestframe.sources.collections import Store, collection_scan, collection_write
from nestframe.sources.intake import numbered_lines
from nestframe.sources.intake import parse_intake_lines as parse_lines
from nestframe.sources.layout import partitioned_collection, read_partition, write_key_table
from nestframe.sources.published import PublishedTable
from nestframe.sources.tables import Registry, read_table, table_path
from nestframe.streaming import changes as S
from nestframe.streaming import documents as SD

# Default parameters of the parameterized jobs.
INACTIVE_SINCE = date(2022, 1, 1)
COURSE_ID = 30000000001
INSTRUCTOR_ID = 40000000001
STUDENT_ID = 20000000001
DEPARTMENT = "Computing and Information Science"
TOP_K = 10


# Documents --------------------------------------------------------------------


def department_documents(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return D.department_documents(r.departments)


def student_documents(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return D.student_documents(r.students, r.departments, r.enrollments, r.courses)


def course_documents(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return D.course_documents(r.courses, r.departments, r.enrollments, r.instructors)


def instructor_documents(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return D.instructor_documents(r.instructors, r.departments, r.courses)


def enrollment_documents(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return D.enrollment_documents(r.enrollments, r.students, r.courses)


# The six queries --------------------------------------------------------------


def students_in_course(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return Q.students_in_course(r.enrollments, r.students, r.departments, COURSE_ID)


def instructor_average_enrollment(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return Q.instructor_average_enrollment(r.instructors, r.courses, r.departments, r.enrollments, INSTRUCTOR_ID)


def courses_in_department(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return Q.courses_in_department(r.courses, r.departments, DEPARTMENT)


def students_per_department(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return Q.students_per_department(r.enrollments, r.courses, r.departments)


def instructors_covering_core(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return Q.instructors_covering_core(r.core_requirements, r.instructors, r.courses, r.departments)


def top_enrolled_courses(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return Q.top_enrolled_courses(r.courses, r.enrollments, TOP_K)


# Registry analytics -----------------------------------------------------------


def course_grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    return A.course_grade_distribution(Registry(spark, base).enrollments)


def repeat_enrollments(spark: SparkSession, base: str) -> DataFrame:
    return A.repeat_enrollments(Registry(spark, base).enrollments)


def courses_without_enrollments(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.courses_without_enrollments(r.courses, r.enrollments)


def students_without_enrollments(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.students_without_enrollments(r.students, r.enrollments)


def cross_department_enrollments(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.cross_department_enrollments(r.enrollments, r.students, r.courses, r.departments)


def monthly_enrollments_by_department(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.monthly_enrollments_by_department(r.enrollments, r.courses, r.departments)


def instructor_reach(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.instructor_reach(r.instructors, r.courses, r.departments, r.enrollments)


def student_credit_totals(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.student_credit_totals(r.students, r.enrollments, r.courses)


def course_date_span(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.course_date_span(r.courses, r.enrollments)


def course_enrollment_sizes(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.course_enrollment_sizes(r.courses, r.enrollments)


def average_course_enrollment(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.average_course_enrollment(r.courses, r.enrollments)


def dangling_department_references(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.dangling_department_references(r.departments, r.students, r.courses, r.instructors)


def department_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return A.department_name_collisions(Registry(spark, base).departments)


def department_teaching_pairs(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.department_teaching_pairs(r.instructors, r.courses, r.departments)


def courses_by_id_list(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.courses_by_id_list(r.core_requirements, r.courses)


def courses_of_instructor(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.courses_of_instructor(r.instructors, r.courses, r.departments, r.enrollments, INSTRUCTOR_ID)


def core_overlap_per_instructor(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return A.core_overlap_per_instructor(r.core_requirements, r.instructors, r.courses, r.departments)


def student_transcripts(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return P.student_transcripts(r.students, r.courses, r.enrollments)


def program_progress(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return P.program_progress(r.core_requirements, r.enrollments)


def course_companions(spark: SparkSession, base: str) -> DataFrame:
    """Students the default course shares with each other course."""
    return A.course_companions(Registry(spark, base).enrollments, COURSE_ID)


def enrollment_dates_as_text(spark: SparkSession, base: str) -> DataFrame:
    return A.enrollment_dates_as_text(Registry(spark, base).enrollments)


def student_enrollment_positions(spark: SparkSession, base: str) -> DataFrame:
    return A.student_enrollment_positions(Registry(spark, base).enrollments)


def enrollments_of_student(spark: SparkSession, base: str) -> DataFrame:
    return A.enrollments_of_student(student_documents(spark, base), STUDENT_ID)


def sql_over_documents(spark: SparkSession, base: str) -> DataFrame:
    return A.names_over_sql(spark, student_documents(spark, base))


# Estimates and samples ----------------------------------------------------------


def approx_students_per_department(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return E.approx_students_per_department(r.enrollments, r.courses, r.departments)


def approx_course_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return E.approx_course_size_quantiles(r.courses, r.enrollments)


def frequent_courses(spark: SparkSession, base: str) -> DataFrame:
    return E.frequent_courses(Registry(spark, base).enrollments)


def stratified_enrollment_sample(spark: SparkSession, base: str) -> DataFrame:
    e = Registry(spark, base).enrollments
    return E.stratified_sample(e, "course_id", 50, "enrollment_id")


# Intake -------------------------------------------------------------------------


def _parsed_once(spark: SparkSession, r: Registry) -> DataFrame:
    """The batch's parsed lines, checkpointed: several checks read them, and they are small."""
    ensure_checkpoint_dir(spark)
    return parse_lines(r.upload_lines).checkpoint()


def parse_intake_lines(spark: SparkSession, base: str) -> DataFrame:
    parsed = parse_lines(Registry(spark, base).upload_lines)
    return parsed.select("file_name", "line_no", "table_name", "fields", "malformed")


def coerce_intake_types(spark: SparkSession, base: str) -> DataFrame:
    return I.type_violations(spark, parse_lines(Registry(spark, base).upload_lines))


def check_text_lengths(spark: SparkSession, base: str) -> DataFrame:
    return I.length_violations(spark, parse_lines(Registry(spark, base).upload_lines))


def check_intake_keys(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return I.key_violations(_parsed_once(spark, r), r.relational())


def check_intake_references(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return I.reference_violations(_parsed_once(spark, r), r.relational())


def intake_violation_report(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return I.violation_report(spark, _parsed_once(spark, r), r.relational())


def intake_validated_load(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    store = fresh_work_dir(spark, "intake-load")
    return I.validated_load(spark, r.upload_lines, r.relational(), store)


def intake_load_resume(spark: SparkSession, base: str) -> DataFrame:
    """Load the batch with a stop after two tables, then run it again in the same store.

    The second run skips the tables the first one appended and carries on;
    the result is the second run's report.
    """
    r = Registry(spark, base)
    store = fresh_work_dir(spark, "intake-resume")
    I.validated_load(spark, r.upload_lines, r.relational(), store, stop_after=2).collect()
    return I.validated_load(spark, r.upload_lines, r.relational(), store)


def csv_files_to_documents(spark: SparkSession, base: str, files: str, work: str | None = None) -> DataFrame:
    """Load the CSV files below ``files`` row by row and bring the collections up to date.

    Returns the Enrollments documents of the enrollments loaded. The loaded rows,
    the quarantined lines and the published collections stay below ``work``;
    called again with it, the job goes on from there.
    """
    work = work or fresh_work_dir(spark, "csv-to-documents")
    store = f"{work}/registry"
    collections = RL.published_collections(spark, f"{work}/collections", Registry(spark, base, store).relational())
    new = RL.load_rows(spark, numbered_lines(spark, files), Registry(spark, base).relational(), store)
    RL.refresh_collections(collections, Registry(spark, base, store).relational(), new)
    return collections["Enrollments"].read().join(new["enrollments"].select(F.col("enrollment_id").alias("_id")), "_id", "left_semi")


# Change feed --------------------------------------------------------------------


def _feed(spark: SparkSession, base: str):
    r = Registry(spark, base)
    path = r.path("enrollment_changes")
    return r, path, r.enrollment_changes.schema


def late_arriving_changes(spark: SparkSession, base: str) -> DataFrame:
    return C.late_arriving_changes(Registry(spark, base).enrollment_changes)


def out_of_order_changes(spark: SparkSession, base: str) -> DataFrame:
    return C.out_of_order_changes(Registry(spark, base).enrollment_changes)


# The stream jobs keep their state in ``work``; called again with the same folder,
# they go on with what has arrived since. By default each call starts afresh.


def stream_distinct_changes(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The feed read as a stream, each change written once, read back."""
    r, path, schema = _feed(spark, base)
    work = work or fresh_work_dir(spark, "distinct-changes")
    S.run_distinct_changes(S.read_change_stream(spark, path, schema), f"{work}/changes", f"{work}/checkpoint")
    return S.read_sink(spark, f"{work}/changes", schema)


def apply_enrollment_changes(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Merge the change stream into the enrollments and publish the current table, read back.

    ``PublishedTable(spark, f"{work}/enrollments", schema)`` reads the newest
    version; readers of an earlier one aren't disturbed.
    """
    r, path, schema = _feed(spark, base)
    work = work or fresh_work_dir(spark, "apply-changes")
    S.run_distinct_changes(S.read_change_stream(spark, path, schema), f"{work}/changes", f"{work}/checkpoint")
    merged = S.current_enrollments(r.enrollments, S.read_sink(spark, f"{work}/changes", schema))
    table = PublishedTable(spark, f"{work}/enrollments", merged.schema)
    table.publish(merged)
    return table.read()


def enrollment_history(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Publish every version each enrollment has had, and the current enrollments beside them; returns the history.

    The tables are ``history`` and ``enrollments`` below ``work``.
    """
    r, path, schema = _feed(spark, base)
    work = work or fresh_work_dir(spark, "enrollment-history")
    S.run_distinct_changes(S.read_change_stream(spark, path, schema), f"{work}/changes", f"{work}/checkpoint")
    versions = C.enrollment_history(r.enrollments, S.read_sink(spark, f"{work}/changes", schema))
    history = PublishedTable(spark, f"{work}/history", versions.schema)
    history.publish(versions)
    current = history.read().filter("valid_to is null").select(*C.ENROLLMENT_COLUMNS)
    PublishedTable(spark, f"{work}/enrollments", current.schema).publish(current)
    return history.read()


def monthly_enrollment_snapshots(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Publish the enrollments as they stood at the end of each month of the feed; returns what changed from month to month.

    The table is ``snapshots`` below ``work``, split by ``month``: a filter on it reads one snapshot only.
    """
    r = Registry(spark, base)
    work = work or fresh_work_dir(spark, "monthly-snapshots")
    monthly = Steps(spark, "monthly-changes").write(C.monthly_changes(r.enrollments, r.enrollment_changes), "changes")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    rows = C.monthly_snapshots(r.enrollments, monthly, first, last)
    snapshots = PublishedTable(spark, f"{work}/snapshots", rows.schema, split_by="month")
    snapshots.publish(rows)
    return C.monthly_report(snapshots.read(), monthly)


def stream_course_enrollment_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    r, path, schema = _feed(spark, base)
    work = work or fresh_work_dir(spark, "course-counts")
    state = S.CourseCountState(spark, f"{work}/state", r.enrollments)
    S.run_course_counts(S.read_change_stream(spark, path, schema), state, f"{work}/checkpoint")
    return state.counts()


def stream_hourly_change_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    r, path, schema = _feed(spark, base)
    work = work or fresh_work_dir(spark, "hourly-changes")
    S.run_hourly_counts(S.read_change_stream(spark, path, schema), f"{work}/counts", f"{work}/checkpoint")
    return S.latest_counts(spark, f"{work}/counts")


# Stores and layouts -------------------------------------------------------------


def relational_partitioned_extract(spark: SparkSession, base: str) -> DataFrame:
    """The students table, read in one scan and split into even ranges of ``student_id``."""
    students = Registry(spark, base).students.select("student_id", "name", "department_id", "email")
    return students.repartitionByRange("student_id")


def registry_to_documents(spark: SparkSession, base: str) -> DataFrame:
    """Migrate the registry into a fresh Parquet store and count the documents read back."""
    store = Store(fresh_work_dir(spark, "collections"))
    return M.migrate(spark, Registry(spark, base).relational(), store)


def documents_to_registry(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Migrate the registry, rebuild its tables from the stored documents and count the values that return.

    The collections are ``collections`` and the rebuilt tables ``registry`` below ``work``.
    """
    work = work or fresh_work_dir(spark, "documents-to-registry")
    tables = Registry(spark, base).relational()
    store = Store(f"{work}/collections")
    M.migrate(spark, tables, store)
    documents = {name: collection_scan(spark, store, name) for name in D.COLLECTIONS}
    found = []
    for name, rows in RS.registry_from_documents(documents).items():
        rows.write.parquet(table_path(f"{work}/registry", name))
        found.append(RS.restored_values(name, tables[name], read_table(spark, f"{work}/registry", name)))
    return reduce(DataFrame.unionByName, found)


def erase_inactive_students(spark: SparkSession, base: str, work: str | None = None, cutoff: date = INACTIVE_SINCE) -> DataFrame:
    """Erase names and emails of students without enrollments since ``cutoff``; returns who they are.

    The erased tables are ``students``, ``Students`` and ``Enrollments`` below
    ``work``. Called again with the same folder, the job finishes what an
    interrupted run has left.
    """
    r = Registry(spark, base)
    work = work or fresh_work_dir(spark, "erase-inactive")
    stored = {}
    for name, rows in (("students", r.students), ("Students", student_documents(spark, base)), ("Enrollments", enrollment_documents(spark, base))):
        stored[name] = PublishedTable(spark, f"{work}/{name}", rows.schema)
        if not stored[name].parts():
            stored[name].publish(rows)
    inactive = Steps(spark, "inactive-students").write(ER.inactive_students(r.enrollments, cutoff), "students")
    ER.erase(stored, inactive)
    return inactive


def collection_query_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the Students, Courses and Instructors collections and answer the six questions from them."""
    store = Store(fresh_work_dir(spark, "query-report"))
    stored = {}
    for name, docs in (("Students", student_documents(spark, base)), ("Courses", course_documents(spark, base)), ("Instructors", instructor_documents(spark, base))):
        collection_write(docs, store, name)
        stored[name] = collection_scan(spark, store, name, docs.schema)
    core = Registry(spark, base).core_requirements
    return Q.report_from_documents(stored["Students"], stored["Courses"], stored["Instructors"], core, COURSE_ID, INSTRUCTOR_ID, DEPARTMENT, TOP_K)


def stale_documents(spark: SparkSession, base: str) -> DataFrame:
    """Store three collections, and compare them with what the registry calls for after the change feed."""
    r = Registry(spark, base)
    store = Store(fresh_work_dir(spark, "stale-documents"))
    current = Steps(spark, "current-enrollments").write(C.apply_changes(r.enrollments, r.enrollment_changes), "enrollments")
    pairs = {
        "Students": (student_documents(spark, base), D.student_documents(r.students, r.departments, current, r.courses, strict=False)),
        "Courses": (course_documents(spark, base), D.course_documents(r.courses, r.departments, current, r.instructors)),
        "Enrollments": (enrollment_documents(spark, base), D.enrollment_documents(current, r.students, r.courses, strict=False)),
    }
    found = []
    for name, (docs, due) in pairs.items():
        collection_write(docs, store, name)
        differing = AU.differing_documents(collection_scan(spark, store, name, docs.schema), due)
        found.append(differing.select(F.lit(name).alias("collection"), "_id", "status"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def documents_json_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The Students collection written as JSON lines and read back with its declared schema."""
    docs = student_documents(spark, base)
    store = Store(fresh_work_dir(spark, "json"), "json")
    collection_write(docs, store, "Students")
    return collection_scan(spark, store, "Students", docs.schema)


def documents_scan_inferred(spark: SparkSession, base: str) -> DataFrame:
    """The Students collection written as JSON lines and read back with inferred field types."""
    docs = student_documents(spark, base)
    store = Store(fresh_work_dir(spark, "json-inferred"), "json")
    collection_write(docs, store, "Students")
    return collection_scan(spark, store, "Students")


def department_partitioned_courses(spark: SparkSession, base: str) -> DataFrame:
    """Courses written split by department name; one department's split read back."""
    docs = course_documents(spark, base)
    path = f"{fresh_work_dir(spark, 'courses-by-department')}/Courses"
    partitioned_collection(docs, path, "department")
    return read_partition(spark, path, docs.schema, "department", DEPARTMENT).select("_id", "name", "credit")


def course_member_index(spark: SparkSession, base: str) -> DataFrame:
    """``key, _id`` pairs of embedded course ids and student documents, written clustered by key."""
    r = Registry(spark, base)
    pairs = r.enrollments.join(r.students.select("student_id"), "student_id", "left_semi").select(
        F.col("course_id").alias("key"), F.col("student_id").alias("_id")
    )
    path = f"{fresh_work_dir(spark, 'course-member-index')}/index"
    write_key_table(pairs, path)
    return spark.read.parquet(path)


def exam_timetable(spark: SparkSession, base: str) -> DataFrame:
    """Exam slots for all courses in progress, without clashes for any student."""
    return T.exam_timetable(Registry(spark, base).enrollments)


def department_reach_by_years(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Distinct students per department for every span of years, from small summaries kept below ``work``.

    Called again with the same folder and a registry of new enrollments, the job adds those to the summaries.
    """
    r = Registry(spark, base)
    stored = PublishedTable(spark, f"{work or fresh_work_dir(spark, 'department-reach')}/summaries", R.SUMMARIES)
    R.add_summaries(stored, R.department_summaries(r.enrollments, r.courses, r.departments))
    return R.reach_by_years(stored.read())


def student_retention(spark: SparkSession, base: str) -> DataFrame:
    """Students per department and year of first enrollment, and how many enrolled in each later year."""
    r = Registry(spark, base)
    return R.student_retention(r.enrollments, r.students, r.departments)


def grading_leniency(spark: SparkSession, base: str) -> DataFrame:
    """Average grades of courses and students, each adjusted for the other."""
    return LE.grading_leniency(spark, Registry(spark, base).enrollments)


# Graphs and learning ------------------------------------------------------------


def student_course_components(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return G.connected_components(r.students, r.enrollments, "student_id", "course_id")


def grade_prediction(spark: SparkSession, base: str) -> DataFrame:
    return L.predict_grades(Registry(spark, base).enrollments)


def enrollment_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected enrollments per course and month for the coming year, and for the last one as a test."""
    r = Registry(spark, base)
    return FC.enrollment_forecast(r.courses, r.enrollments)


def course_recommendation(spark: SparkSession, base: str) -> DataFrame:
    r = Registry(spark, base)
    return L.recommend_courses(r.enrollments, r.students, r.courses)


def refresh_documents_from_changes(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Students collection kept current by the change stream, writing only the documents it touches; read back."""
    r, path, schema = _feed(spark, base)
    work = work or fresh_work_dir(spark, "refresh-documents")
    refresher = SD.DocumentRefresher(spark, f"{work}/collections", r.relational(), schema)
    refresher.initialize()
    SD.run_refresh(S.read_change_stream(spark, path, schema, max_files=None), refresher, f"{work}/checkpoint")
    return refresher.students()
