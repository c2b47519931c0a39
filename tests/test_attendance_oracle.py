"""Attendance operators against expected-result SQL run by DuckDB over the same tables."""

import pytest

from tallyframe.operators import attendance_sql as ref
from tallyframe.plans import attendance as jobs
from tests.conftest import assert_same_rows, duck_columns, duck_rows, scale_dir

CASES = {
    "absence_over_threshold": (jobs.absence_over_threshold, ref.ABSENCE_OVER_THRESHOLD_SQL),
    "unvalidated_absences": (jobs.unvalidated_absences, ref.UNVALIDATED_ABSENCES_SQL),
    "html_tables": (jobs.html_tables, ref.HTML_TABLES_SQL),
    "manager_reports": (jobs.manager_reports, ref.MANAGER_REPORTS_SQL),
    "validation_queue_by_team": (jobs.validation_queue_by_team, ref.VALIDATION_QUEUE_BY_TEAM_SQL),
    "team_absence_summary": (jobs.team_absence_summary, ref.TEAM_ABSENCE_SUMMARY_SQL),
    "attendance_reconciliation": (
        jobs.attendance_reconciliation,
        ref.ATTENDANCE_RECONCILIATION_SQL,
    ),
    "attendance_validation": (jobs.attendance_validation, ref.ATTENDANCE_VALIDATION_SQL),
}

STORED = {
    "absence_report_drafts": (jobs.absence_report_drafts, ref.ABSENCE_REPORT_DRAFTS_SQL),
    "absence_validation_export": (
        jobs.absence_validation_export,
        ref.ABSENCE_VALIDATION_EXPORT_SQL,
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, scale):
    job, sql = CASES[name]
    source = scale_dir(scale)
    result = job(spark, source)
    assert result.columns == duck_columns(sql, source)
    assert_same_rows(result.collect(), duck_rows(sql, source))


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_jobs_match_and_rerun(spark, store, name):
    job, sql = STORED[name]
    source = scale_dir("sf0.01")
    expected = duck_rows(sql, source)
    assert_same_rows(job(spark, source, table=f"t_{name}", location=store).collect(), expected)
    assert_same_rows(job(spark, source, table=f"t_{name}", location=store).collect(), expected)
