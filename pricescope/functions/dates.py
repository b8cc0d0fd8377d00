"""The date-text rule and calendar columns.

A date text names a day when, after trimming spaces, it is a 4-digit year, a
1-2 digit month and a 1-2 digit day separated by ``-`` or ``/`` (mixed
allowed), optionally followed by a space or ``T`` and anything else, and the
three numbers form a real calendar date.  Everything else names no day.

All expressions are plain Spark SQL functions, so they run inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_text(text: Column | str, strict: bool = False) -> Column:
    """The day a date text names, as a ``date``; null when it names none.

    With ``strict`` a text that names no day fails the job at run time (the
    check is an expression, so it costs no extra pass over the data).
    """
    trimmed = F.ltrim(_col(text))
    # A cast to date also takes longer years, signs, and years or months alone at the end of
    # the text; the fifth character rules out the first two and the added words the others.
    dashed = F.concat(F.replace(trimmed, F.lit("/"), F.lit("-")), F.lit(" or later"))
    parsed = F.when(F.substring(trimmed, 5, 1).isin("-", "/"), dashed.try_cast("date"))
    if not strict:
        return parsed
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("date text names no day: "),
                               F.coalesce(_col(text), F.lit("NULL")))).cast("date"),
    ).otherwise(parsed)


def names_a_day(text: Column | str) -> Column:
    """True when the text names a day under the date-text rule."""
    return day_of_text(text).isNotNull()


def weekday_name(day: Column | str) -> Column:
    """Lower-case English weekday name, without padding."""
    return F.lower(F.date_format(_col(day), "EEEE"))


def day_ordinal(day: Column | str) -> Column:
    """Weekday number, Monday 1 to Sunday 7."""
    return (F.weekday(_col(day)) + 1).cast("int")


def month_number(day: Column | str) -> Column:
    """Month of the year, 1 to 12."""
    return F.month(_col(day)).cast("int")


def month_start(day: Column | str) -> Column:
    """First day of the day's month."""
    return F.trunc(_col(day), "month")
