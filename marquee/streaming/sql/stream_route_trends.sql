-- uses: parse_server_log
SELECT array_to_string([regexp_replace(segment, '^[0-9]+$', '{id}') FOR segment IN string_split(url_path, '/')], '/')
           AS route,
       date_trunc('hour', ts) AS hour_start, count(*) AS responses, avg((status_code = 200)::INT) AS success_rate,
       1000 * avg(seconds) AS avg_ms
FROM parse_server_log WHERE kind = 'response' GROUP BY ALL
