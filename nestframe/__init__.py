"""nestframe: relational registry tables to nested document collections, on Spark.

The library loads raw CSV intake into typed, checked registry tables, migrates
those tables into nested document collections (students with embedded
enrollments, courses with enrolled students, instructors with the courses of
their department), answers analytical queries over both forms, and keeps the
results current as an enrollment change feed streams in.

Every operator is a plain function from DataFrames to a DataFrame, built with
the DataFrame and SQL APIs so that Catalyst plans and Spark runs the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
