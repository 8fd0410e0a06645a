-- Each cycle with the types of its alerts and their worst severity.
-- uses: probe_summary, threshold_alerts
SELECT p.*, coalesce(alert_types, []) AS alert_types, worst_severity
FROM probe_summary p LEFT JOIN (
    SELECT cycle_id, list(alert_type ORDER BY alert_no) AS alert_types, min(severity) AS worst_severity
    FROM threshold_alerts GROUP BY cycle_id) USING (cycle_id)
