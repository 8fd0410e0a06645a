-- uses: threshold_alerts, last_day_cycles
SELECT instance_name,
       row_number() OVER (PARTITION BY instance_name ORDER BY ts DESC, cycle_id DESC, alert_no DESC)::INT AS recency,
       cycle_id, ts, alert_type, severity
FROM threshold_alerts SEMI JOIN last_day_cycles USING (cycle_id) QUALIFY recency <= 10
