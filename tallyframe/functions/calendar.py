"""Calendar arithmetic that counts boundaries, as SQL Server's DATEDIFF does."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column) -> Column:
    """First day of the month of ``col``, as a date (not a timestamp)."""
    return F.trunc(col, "month")


def year_boundaries(start: Column, end: Column) -> Column:
    """Number of calendar-year boundaries from ``start`` to ``end``.

    Birthdays are ignored: 1982-12-31 to 2002-01-01 is 20.
    """
    return F.year(end) - F.year(start)


def month_boundaries(start: Column, end: Column) -> Column:
    """Number of calendar-month boundaries from ``start`` to ``end``.

    31 January to 1 February is 1; ``months_between`` would give a fraction
    and ``timestampdiff`` would give 0.
    """
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
