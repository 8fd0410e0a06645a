-- Each dumped list text, and its value if it is strict JSON. DuckDB alone would let trailing commas and NaN pass.
SELECT *, CASE WHEN json_valid(dump) AND NOT regexp_matches(
    regexp_replace(dump, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN dump END::JSON AS doc
FROM (
    SELECT export_id, unnest(['movie_cast', 'keywords']) AS column_name, unnest([movie_cast, keywords]) AS dump
    FROM movie_exports)
