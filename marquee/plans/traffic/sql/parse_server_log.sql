WITH split AS (
    SELECT line_id, regexp_extract(line_text,
        '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:\d\d,\d{3}) - [^ ]+ - ([^ ]+) - (.*)$',
        ['stamp', 'level', 'message']) AS l
    FROM server_log
), readable AS (
    SELECT line_id, try_cast(replace(l.stamp, ',', '.') AS TIMESTAMP) AS ts, l.level AS log_level,
           regexp_extract(l.message, '(?s)^Request: ([A-Z]+) (/.*)$', ['verb', 'path']) AS q,
           regexp_extract(l.message, '(?s)^Response: (\d{3}) - Time: (\d+\.\d{3})s - Path: (/.*)$',
               ['code', 'took', 'path']) AS a,
           regexp_extract(l.message, '(?s)^Error: (.*) - Time: (\d+\.\d{3})s$', ['reason', 'took']) AS e
    FROM split WHERE ts >= TIMESTAMP '0001-01-01'
)
SELECT line_id,
       CASE WHEN ts IS NULL THEN 'unreadable' WHEN q.verb <> '' THEN 'request' WHEN a.code <> '' THEN 'response'
            WHEN e.took <> '' THEN 'error' ELSE 'other' END AS kind,
       ts, log_level, nullif(q.verb, '') AS http_method, nullif(q.path || a.path, '') AS url_path,
       nullif(a.code, '')::INT AS status_code, nullif(a.took || e.took, '')::DOUBLE AS seconds,
       CASE WHEN e.took <> '' THEN e.reason END AS error_text
FROM server_log LEFT JOIN readable USING (line_id)
