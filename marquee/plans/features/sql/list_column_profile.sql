-- uses: dumped_values
WITH shaped AS (
    SELECT export_id, column_name,
           CASE WHEN dump IS NULL THEN 'missing' WHEN doc IS NULL THEN 'invalid'
                WHEN json_type(doc) IN ('ARRAY', 'OBJECT') THEN lower(json_type(doc)) ELSE 'scalar' END AS shape,
           CASE json_type(doc) WHEN 'ARRAY' THEN json_array_length(doc)
                               WHEN 'OBJECT' THEN list_unique(json_keys(doc)) END::INT AS size
    FROM dumped_values
)
SELECT column_name, shape, count(*) AS row_count, min(export_id) AS first_export_id,
       avg(size) AS avg_length, max(size) AS max_length
FROM shaped GROUP BY ALL
