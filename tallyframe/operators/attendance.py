"""Attendance reporting: absence filters, per-team HTML tables and draft
report messages built as table rows. Nothing is ever sent.

The worksheet filters become predicates on named columns, and the rendered
range becomes an HTML string per team, assembled in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import html_escape

# Default absence threshold: 0.01% as a fraction of the shift.
ABSENCE_THRESHOLD = 0.0001

# Columns of the rendered absence table, in order.
REPORT_COLUMNS = ["employee_id", "employee_name", "work_date", "scheduled_minutes", "absent_minutes"]

# Fixed parts of the draft message body.
GREETING = "Hi Team,<br><br>"
TABLE_OPEN = '<table align="left">'

# Rows per first-level chunk when a team's table is assembled.
CHUNK_ROWS = 4096


def absence_over_threshold(
    intraday: DataFrame, col: str = "absence_rate", threshold: float = ABSENCE_THRESHOLD
) -> DataFrame:
    """Shifts whose absence rate is strictly above ``threshold``; NULL rates are left out."""
    return intraday.filter(F.col(col) > F.lit(threshold))


def is_blank(col: Column) -> Column:
    """True for NULL or empty text; a single space is not blank."""
    return col.isNull() | (col == F.lit(""))


def unvalidated_absences(
    log: DataFrame, status_col: str = "status", validation_col: str = "validation"
) -> DataFrame:
    """Entries marked absent (any letter case, no surrounding spaces) with blank validation."""
    return log.filter(
        (F.lower(F.col(status_col)) == F.lit("absent")) & is_blank(F.col(validation_col))
    )


def attendance_reconciliation(intraday: DataFrame, log: DataFrame) -> DataFrame:
    """Compare absent shifts with logged absences, per employee and day.

    One row where there is either: ``finding`` is ``matched``, ``not_logged``
    or ``no_absent_shift``. Both sides are reduced to the same columns and
    summed in one aggregation, so neither is joined row by row.
    """
    count = F.lit(1).cast("bigint")
    nothing = F.lit(0).cast("bigint")
    keys = ["employee_id", "work_date"]
    shifts = absence_over_threshold(intraday).select(
        *keys,
        count.alias("absent_shifts"),
        F.col("absent_minutes").cast("bigint").alias("absent_minutes"),
        nothing.alias("absence_entries"),
        nothing.alias("unvalidated_entries"),
    )
    entries = log.filter(F.lower("status") == "absent").select(
        *keys,
        nothing.alias("absent_shifts"),
        F.lit(None).cast("bigint").alias("absent_minutes"),
        count.alias("absence_entries"),
        is_blank(F.col("validation")).cast("bigint").alias("unvalidated_entries"),
    )
    found = shifts.unionByName(entries).groupBy(*keys)
    sums = ["absent_shifts", "absent_minutes", "absence_entries", "unvalidated_entries"]
    return found.agg(*[F.sum(c).alias(c) for c in sums]).withColumn(
        "finding",
        F.when(F.col("absence_entries") == 0, "not_logged")
        .when(F.col("absent_shifts") == 0, "no_absent_shift")
        .otherwise("matched"),
    )


def _cell_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = col.cast("decimal(38,10)").cast("string")
        text = F.regexp_replace(text, r"\.?0+$", "")
    else:
        text = col.cast("string")
    return F.coalesce(html_escape(text), F.lit(""))


def header_html(cols: Sequence[str]) -> str:
    """The table's opening and header row."""
    return TABLE_OPEN + "<tr>" + "".join(f"<th>{c}</th>" for c in cols) + "</tr>"


def empty_table_html(cols: Sequence[str] = REPORT_COLUMNS) -> str:
    """A header-only table, for a report with no rows."""
    return header_html(cols) + "</table>"


def row_html(df: DataFrame, cols: Sequence[str]) -> Column:
    """``<tr><td>...</td>...</tr>`` for one row: escaped text, NULL as an empty cell."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in cols if c not in types]
    if missing:
        raise ValueError(f"unknown report columns: {missing}")
    cells = [F.concat(F.lit("<td>"), _cell_text(F.col(c), types[c]), F.lit("</td>")) for c in cols]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def _ordered_concat(parts: Column, value: str) -> Column:
    """Join the ``value`` fields of an array of structs, sorted by their first field."""
    return F.array_join(F.transform(F.array_sort(parts), lambda p: p[value]), "")


def html_tables(
    rows: DataFrame,
    key: str = "team_id",
    cols: Sequence[str] = REPORT_COLUMNS,
    order_by: str = "row_id",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Render each ``key`` group's rows as one plain HTML table, ordered by ``order_by``.

    Each row becomes its ``<tr>`` fragment where it is read. Fragments are
    then joined in two ordered levels: within chunks of ``chunk_rows``
    consecutive ``order_by`` values, and then the chunks of each group. No
    aggregation ever holds more than one chunk of raw fragments, and the
    result does not depend on partitioning or input order. ``order_by`` must
    be a whole number that is unique per row.
    """
    fragments = rows.select(
        F.col(key),
        F.col(order_by).alias("_order"),
        row_html(rows, cols).alias("_tr"),
    ).withColumn("_chunk", F.call_function("div", F.col("_order"), F.lit(chunk_rows)))
    chunks = fragments.groupBy(key, "_chunk").agg(
        F.count("*").alias("_n"),
        _ordered_concat(F.collect_list(F.struct("_order", "_tr")), "_tr").alias("_html"),
    )
    tables = chunks.groupBy(key).agg(
        F.sum("_n").alias("row_count"),
        _ordered_concat(F.collect_list(F.struct("_chunk", "_html")), "_html").alias("_body"),
    )
    return tables.select(
        key,
        F.col("row_count").cast("bigint").alias("row_count"),
        F.concat(F.lit(header_html(cols)), F.col("_body"), F.lit("</table>")).alias("html"),
    )


def manager_reports(
    rows: DataFrame,
    config: DataFrame,
    key: str = "team_id",
    cols: Sequence[str] = REPORT_COLUMNS,
    order_by: str = "row_id",
) -> DataFrame:
    """One draft message per config row: recipients, subject and an HTML body.

    The body is the greeting, the configured text (passed through as HTML),
    a line break, the group's table (header only when it has no rows) and
    two line breaks. BCC is always empty; groups without a config row get no
    message.
    """
    tables = html_tables(rows, key, cols, order_by).select(key, "html")
    body = F.concat(
        F.lit(GREETING),
        F.coalesce(F.col("body"), F.lit("")),
        F.lit("<br>"),
        F.coalesce(F.col("html"), F.lit(empty_table_html(cols))),
        F.lit("<br><br>"),
    )
    return config.join(tables, key, "left").select(
        key,
        F.col("mail_to"),
        F.coalesce(F.col("mail_cc"), F.lit("")).alias("mail_cc"),
        F.lit("").alias("mail_bcc"),
        F.col("subject"),
        body.alias("html_body"),
    )


def validation_queue_by_team(log: DataFrame) -> DataFrame:
    """Open (unvalidated) absences and distinct employees per team."""
    return (
        unvalidated_absences(log)
        .groupBy("team_id")
        .agg(
            F.count("*").alias("open_absences"),
            F.count_distinct("employee_id").alias("employees"),
        )
    )


def team_absence_summary(intraday: DataFrame, threshold: float = ABSENCE_THRESHOLD) -> DataFrame:
    """Per (team, working day): shifts, absent and scheduled minutes, shifts over threshold."""
    return intraday.groupBy("team_id", "work_date").agg(
        F.count("*").alias("shifts"),
        F.sum("absent_minutes").cast("bigint").alias("absent_minutes"),
        F.sum("scheduled_minutes").cast("bigint").alias("scheduled_minutes"),
        F.count_if(F.col("absence_rate") > F.lit(threshold)).alias("over_threshold"),
    )
