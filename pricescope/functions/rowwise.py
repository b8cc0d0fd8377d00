"""Row-wise statistics across a list of columns, and small numeric helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into null, so both mean "no value"."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def row_null_count(cols: Sequence[str]) -> Column:
    """How many of the columns are null on the row."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)).cast("int")


def row_mean(cols: Sequence[str]) -> Column:
    """Mean of the non-null columns on the row; null when all are null."""
    present = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))
    return F.when(present > 0, total / present)


def log_positive(c: Column | str) -> Column:
    """Natural log, null when the value is null or not above zero."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col > 0, F.ln(col))
