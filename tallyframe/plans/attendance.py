"""Attendance jobs over the exported sheets: filters, per-team tables, draft
messages and the stored validation list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import attendance as ops
from tallyframe.operators import quality
from tallyframe.plans.common import load
from tallyframe.sources import replace_table


def _intraday(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "intraday_attendance")


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "attendance_log")


def absence_over_threshold(
    spark: SparkSession, source_dir: str, threshold: float = ops.ABSENCE_THRESHOLD
) -> DataFrame:
    """Intraday shifts whose absence rate is above ``threshold``."""
    return ops.absence_over_threshold(_intraday(spark, source_dir), threshold=threshold)


def unvalidated_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidated absences that have no validation yet."""
    return ops.unvalidated_absences(_log(spark, source_dir))


def html_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """One HTML table per team of its above-threshold absence shifts."""
    return ops.html_tables(ops.absence_over_threshold(_intraday(spark, source_dir)))


def manager_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """One draft absence message per configured team."""
    return ops.manager_reports(
        ops.absence_over_threshold(_intraday(spark, source_dir)),
        load(spark, source_dir, "report_settings"),
    )


def validation_queue_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open absences and employees waiting for validation per team."""
    return ops.validation_queue_by_team(_log(spark, source_dir))


def team_absence_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shifts, minutes and shifts over threshold per (team, day)."""
    return ops.team_absence_summary(_intraday(spark, source_dir))


def absence_report_drafts(
    spark: SparkSession,
    source_dir: str,
    table: str = "absence_report_drafts",
    location: str | None = None,
) -> DataFrame:
    """Whole reporting run: filter, render, and store one draft per configured team.

    Both sheets are read with declared schemas. The drafts are stored as
    table ``table`` (addressable by team_id); a rerun swaps in the new set
    in one step. Nothing is sent.
    """
    drafts = manager_reports(spark, source_dir)
    return replace_table(drafts, table, location)


def absence_validation_export(
    spark: SparkSession,
    source_dir: str,
    table: str = "absence_validation_queue",
    location: str | None = None,
) -> DataFrame:
    """Store the absences that still need validation for the validators.

    A rerun replaces the list, so entries validated since the previous run
    disappear from it.
    """
    return replace_table(ops.unvalidated_absences(_log(spark, source_dir)), table, location)


def export_report_pages(drafts: DataFrame, path: str, key: str = "team_id") -> None:
    """Write each draft's HTML body as a text file, one folder per ``key`` value.

    ``path`` must not exist yet: an export never replaces an earlier one.
    """
    drafts.select(key, "html_body").write.mode("errorifexists").partitionBy(key).text(path)


def attendance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absent shifts against logged absences, one row per employee and day with either."""
    return ops.attendance_reconciliation(_intraday(spark, source_dir), _log(spark, source_dir))


def attendance_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of shifts and log entries the absence reports handle specially, one row per rule."""
    return quality.attendance_validation(
        _intraday(spark, source_dir),
        _log(spark, source_dir),
        load(spark, source_dir, "report_settings"),
    )
