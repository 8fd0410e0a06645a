-- uses: probe_summary
SELECT cycle_id, alert_no, alert_type, severity, instance_name, ts, observed
FROM probe_summary, LATERAL (VALUES
    (1, 'API_DOWN', 'CRITICAL', NULL, health_status IS DISTINCT FROM 'healthy'),
    (2, 'SLOW_RESPONSE', 'WARNING', health_ms, health_status = 'healthy' AND round(health_ms, 9) > 1000),
    (3, 'LOW_SUCCESS_RATE', 'CRITICAL', rec_success_rate, round(rec_success_rate, 9) < 0.95),
    (4, 'LOW_RECOMMENDATION_COUNT', 'WARNING', avg_recommendations, round(avg_recommendations, 9) < 3),
    (5, 'LOW_SIMILARITY', 'WARNING', avg_similarity, round(avg_similarity, 9) < 0.05)
) AS rules (alert_no, alert_type, severity, observed, is_broken)
WHERE is_broken
