WITH cycles AS (
    SELECT DISTINCT ON (cycle_id) *, try_cast(checked_at AS TIMESTAMP) AS ts,
           [p FOR p IN rec_probes IF p.status = 'success'] AS recs,
           [p FOR p IN search_probes IF p.status = 'success'] AS searches
    FROM monitor_cycles
    WHERE regexp_full_match(checked_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        AND checked_at >= '0001'
)
SELECT cycle_id, instance_name, ts, health_check.status AS health_status, health_check.response_time_ms AS health_ms,
       coalesce(len(recs) / nullif(len(rec_probes), 0), 0) AS rec_success_rate,
       coalesce(list_avg([p.response_time_ms FOR p IN recs]), 'Infinity'::DOUBLE) AS rec_ms,
       coalesce(list_avg([p.num_recommendations FOR p IN recs]), 0) AS avg_recommendations,
       coalesce(list_avg([p.avg_similarity FOR p IN recs]), 0) AS avg_similarity,
       coalesce(len(searches) / nullif(len(search_probes), 0), 0) AS search_success_rate,
       coalesce(list_avg([p.response_time_ms FOR p IN searches]), 'Infinity'::DOUBLE) AS search_ms,
       coalesce(list_avg([p.num_results FOR p IN searches]), 0) AS avg_results
FROM cycles WHERE ts IS NOT NULL
