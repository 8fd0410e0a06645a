-- uses: alerted_cycles
SELECT cycle_id, instance_name, row_number() OVER (PARTITION BY instance_name ORDER BY ts DESC, cycle_id DESC)::INT
           AS recency,
       ts, health_status, rec_success_rate, avg_similarity, search_success_rate, alert_types
FROM alerted_cycles QUALIFY recency <= 1000
