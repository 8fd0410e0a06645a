-- uses: probe_summary
SELECT * FROM probe_summary QUALIFY ts > max(ts) OVER () - INTERVAL 24 HOUR
