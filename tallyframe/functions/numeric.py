"""Division, means and percent labels with SQL Server's integer semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncated toward zero; NULL on a NULL or zero divisor.

    Spark's ``div`` truncates like SQL Server's integer ``/``; the guard keeps
    ANSI mode from failing the whole job on one zero divisor.
    """
    return F.when(denominator != 0, F.call_function("div", numerator, denominator))


def truncating_mean(total: Column, count: Column) -> Column:
    """Mean of whole numbers truncated toward zero, as ``AVG(bigint)`` returns."""
    return truncating_div(total, count)


def ratio_percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` in double; NULL on a NULL or zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def _rounded(value: Column) -> Column:
    # The double is first fixed at ten decimals so that rounding to two is
    # half away from zero on the decimal value a reader sees (1.005 -> 1.01).
    return F.round(value.try_cast("decimal(38,10)"), 2)


def percent_value(numerator: Column, denominator: Column) -> Column:
    """Percent rounded to 2 decimals half away from zero, as a double."""
    return _rounded(ratio_percent(numerator, denominator)).cast("double")


def percent_label(numerator: Column, denominator: Column) -> Column:
    """Percent text such as ``50%`` or ``33.33%``; just ``%`` when undefined.

    Rounded to two decimals half away from zero and written without trailing
    zeros or thousands separator, like ``CONCAT(ROUND(a / b * 100, 2), '%')``
    over a float, where CONCAT turns NULL into empty text.
    """
    text = F.regexp_replace(
        _rounded(ratio_percent(numerator, denominator)).cast("string"), r"\.?0+$", ""
    )
    return F.concat_ws("", text, F.lit("%"))
