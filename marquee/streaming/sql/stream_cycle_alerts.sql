-- uses: alerted_cycles
SELECT cycle_id, instance_name, ts, alert_types, worst_severity FROM alerted_cycles
