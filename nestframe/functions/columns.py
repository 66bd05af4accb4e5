"""Column expressions shared by the operators; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE = "yyyy-MM-dd"


def date_to_iso(c: Column | str) -> Column:
    """A date as ISO ``yyyy-MM-dd`` text, the form documents store; null stays null."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, ISO_DATE)


def empty_if_null(c: Column, element_type: T.DataType) -> Column:
    """Replace a missing array by an empty one: a parent without children gets ``[]``."""
    return F.coalesce(c, F.array().cast(T.ArrayType(element_type)))


def required(value: Column, present: Column, message: str) -> Column:
    """``value``, or a runtime error when ``present`` is null.

    The check travels inside the plan, so a missing parent row fails the job
    that reads it without a separate validation pass.
    """
    return F.when(present.isNull(), F.raise_error(F.lit(message))).otherwise(value)


def is_integer_text(c: Column) -> Column:
    """True when text is an optional minus followed by digits."""
    return c.rlike(r"^-?[0-9]+$")


def integer_from_text(c: Column) -> Column:
    """A 64-bit integer from text of optional minus and digits; null otherwise or out of range."""
    return F.when(is_integer_text(c), c.try_cast(T.LongType()))


def date_from_text(c: Column, pattern: str = "dd-MM-yyyy") -> Column:
    """A real calendar date from text in ``pattern``; null for anything else."""
    shape = "^" + pattern.replace("dd", "[0-9]{2}").replace("MM", "[0-9]{2}").replace(
        "yyyy", "[0-9]{4}"
    ) + "$"
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def utc_instant(ntz: Column) -> Column:
    """A zone-free ``TIMESTAMP_NTZ`` as the instant it names in UTC, whatever the session time zone."""
    return F.make_timestamp_ltz(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"),
    )


def epoch_micros(ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, free of daylight-saving shifts."""
    return F.unix_micros(utc_instant(ntz))
