"""Expected-result SQL (DuckDB dialect) stating what the attendance operators return."""

from tallyframe.operators.attendance import REPORT_COLUMNS, empty_table_html, header_html

ABSENCE_OVER_THRESHOLD_SQL = "SELECT * FROM intraday_attendance WHERE absence_rate > 0.0001"

UNVALIDATED_ABSENCES_SQL = """
SELECT * FROM attendance_log
WHERE lower(status) = 'absent' AND (validation IS NULL OR validation = '')
"""


def _cell(c: str) -> str:
    return (
        f"'<td>' || coalesce(replace(replace(replace(CAST({c} AS VARCHAR), '&', '&amp;'), "
        f"'<', '&lt;'), '>', '&gt;'), '') || '</td>'"
    )


_ROW = "'<tr>' || " + " || ".join(_cell(c) for c in REPORT_COLUMNS) + " || '</tr>'"

HTML_TABLES_SQL = f"""
SELECT team_id, CAST(count(*) AS BIGINT) AS row_count,
       '{header_html(REPORT_COLUMNS)}' || string_agg({_ROW}, '' ORDER BY row_id) || '</table>'
         AS html
FROM intraday_attendance WHERE absence_rate > 0.0001 GROUP BY team_id
"""

MANAGER_REPORTS_SQL = f"""
SELECT s.team_id, s.mail_to, coalesce(s.mail_cc, '') AS mail_cc, '' AS mail_bcc, s.subject,
       'Hi Team,<br><br>' || coalesce(s.body, '') || '<br>'
         || coalesce(t.html, '{empty_table_html(REPORT_COLUMNS)}') || '<br><br>' AS html_body
FROM report_settings s LEFT JOIN ({HTML_TABLES_SQL}) t ON s.team_id = t.team_id
"""

ABSENCE_REPORT_DRAFTS_SQL = MANAGER_REPORTS_SQL

ABSENCE_VALIDATION_EXPORT_SQL = UNVALIDATED_ABSENCES_SQL

VALIDATION_QUEUE_BY_TEAM_SQL = f"""
SELECT team_id, CAST(count(*) AS BIGINT) AS open_absences,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM ({UNVALIDATED_ABSENCES_SQL}) u GROUP BY team_id
"""

TEAM_ABSENCE_SUMMARY_SQL = """
SELECT team_id, work_date, CAST(count(*) AS BIGINT) AS shifts,
       CAST(sum(absent_minutes) AS BIGINT) AS absent_minutes,
       CAST(sum(scheduled_minutes) AS BIGINT) AS scheduled_minutes,
       CAST(count(*) FILTER (WHERE absence_rate > 0.0001) AS BIGINT) AS over_threshold
FROM intraday_attendance GROUP BY team_id, work_date
"""

ATTENDANCE_VALIDATION_SQL = """
WITH s AS (
  SELECT i.absence_rate, i.scheduled_minutes, c.team_id AS configured
  FROM intraday_attendance i
  LEFT JOIN (SELECT DISTINCT team_id FROM report_settings) c ON i.team_id = c.team_id
)
SELECT 'rate_missing' AS rule,
       CAST(count(*) FILTER (WHERE absence_rate IS NULL) AS BIGINT) AS violations FROM s
UNION ALL
SELECT 'rate_at_threshold', CAST(count(*) FILTER (WHERE absence_rate = 0.0001) AS BIGINT) FROM s
UNION ALL
SELECT 'zero_scheduled', CAST(count(*) FILTER (WHERE scheduled_minutes = 0) AS BIGINT) FROM s
UNION ALL
SELECT 'team_without_settings', CAST(count(*) FILTER (WHERE configured IS NULL) AS BIGINT) FROM s
UNION ALL
SELECT 'status_with_spaces', CAST(count(*) FILTER (
         WHERE lower(trim(status)) = 'absent' AND lower(status) <> 'absent') AS BIGINT)
FROM attendance_log
UNION ALL
SELECT 'validation_only_spaces', CAST(count(*) FILTER (
         WHERE length(validation) > 0 AND trim(validation) = '') AS BIGINT)
FROM attendance_log
"""

ATTENDANCE_RECONCILIATION_SQL = """
WITH s AS (
  SELECT employee_id, work_date, count(*) AS n, sum(absent_minutes) AS minutes
  FROM intraday_attendance WHERE absence_rate > 0.0001 GROUP BY 1, 2
), e AS (
  SELECT employee_id, work_date, count(*) AS n,
         count(*) FILTER (WHERE validation IS NULL OR validation = '') AS waiting
  FROM attendance_log WHERE lower(status) = 'absent' GROUP BY 1, 2
)
SELECT coalesce(s.employee_id, e.employee_id) AS employee_id,
       coalesce(s.work_date, e.work_date) AS work_date,
       CAST(coalesce(s.n, 0) AS BIGINT) AS absent_shifts,
       CAST(s.minutes AS BIGINT) AS absent_minutes,
       CAST(coalesce(e.n, 0) AS BIGINT) AS absence_entries,
       CAST(coalesce(e.waiting, 0) AS BIGINT) AS unvalidated_entries,
       CASE WHEN e.n IS NULL THEN 'not_logged' WHEN s.n IS NULL THEN 'no_absent_shift'
            ELSE 'matched' END AS finding
FROM s FULL JOIN e ON s.employee_id IS NOT DISTINCT FROM e.employee_id
                  AND s.work_date IS NOT DISTINCT FROM e.work_date
"""
