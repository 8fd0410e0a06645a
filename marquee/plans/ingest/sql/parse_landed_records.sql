-- DuckDB reads trailing commas, NaN and Infinity as JSON, so those are ruled out on the text outside strings.
WITH documents AS (
    SELECT record_id,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
               regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN body END::JSON AS doc
    FROM landed_movies
), given AS (
    SELECT *, CASE WHEN json_type(doc, '$.movie_cast') <> 'NULL' THEN doc -> 'movie_cast' ELSE doc -> 'cast' END
               AS names
    FROM documents
), typed AS (
    SELECT *,
           try_cast(doc ->> 'id' AS BIGINT) AS id,
           try_cast(doc ->> 'popularity' AS DECIMAL(20, 6)) AS popularity,
           try_cast(doc ->> 'vote_average' AS DECIMAL(20, 6)) AS vote_average,
           nullif(doc ->> 'release_date', '') AS day_text,
           [doc -> 'backdrop_path', doc -> 'original_language', doc -> 'original_title', doc -> 'overview',
            doc -> 'poster_path', doc -> 'release_date']
               || coalesce(json_extract(names, '$[*]'), []) || json_extract(doc, '$.keywords[*]') AS texts,
           [doc -> 'vote_count'] || json_extract(doc, '$.genre_ids[*]') AS integers
    FROM given
), judged AS (
    SELECT record_id, CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN id IS NULL OR json_type(doc, '$.id') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_id'
        WHEN json_type(doc, '$.title') IS DISTINCT FROM 'VARCHAR' THEN 'no_title'
        WHEN list_bool_or([json_type(x) NOT IN ('VARCHAR', 'NULL') FOR x IN texts])
          OR list_bool_or([json_type(x) <> 'NULL' AND (json_type(x) NOT IN ('BIGINT', 'UBIGINT')
                           OR try_cast(x::VARCHAR AS INT) IS NULL) FOR x IN integers])
          OR json_type(doc, '$.genre_ids') NOT IN ('ARRAY', 'NULL')
          OR json_type(doc, '$.adult') NOT IN ('BOOLEAN', 'NULL')
          OR json_type(doc, '$.video') NOT IN ('BOOLEAN', 'NULL')
          OR json_type(doc, '$.popularity') = 'VARCHAR' OR json_type(doc, '$.vote_average') = 'VARCHAR'
          OR (json_type(doc, '$.popularity') <> 'NULL' AND popularity IS NULL)
          OR (json_type(doc, '$.vote_average') <> 'NULL' AND vote_average IS NULL)
          OR NOT regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}') OR day_text < '0001'
          OR (day_text IS NOT NULL AND try_cast(day_text AS DATE) IS NULL)
          OR length(doc ->> 'original_language') > 10 THEN 'bad_value' END AS reject_reason
    FROM typed
)
SELECT j.record_id, reject_reason, id,
       try_cast(doc ->> 'adult' AS BOOLEAN) AS adult,
       doc ->> 'backdrop_path' AS backdrop_path,
       try_cast(doc -> 'genre_ids' AS INT[]) AS genre_ids,
       doc ->> 'original_language' AS original_language,
       doc ->> 'original_title' AS original_title,
       doc ->> 'overview' AS overview,
       popularity,
       doc ->> 'poster_path' AS poster_path,
       try_cast(day_text AS DATE) AS release_date,
       doc ->> 'title' AS title,
       try_cast(doc ->> 'video' AS BOOLEAN) AS video,
       vote_average,
       try_cast(doc ->> 'vote_count' AS INT) AS vote_count,
       CASE WHEN reject_reason IS NULL THEN coalesce(json_extract_string(names, '$[*]'), []) END AS movie_cast,
       json_extract_string(doc, '$.keywords[*]') AS keywords
FROM judged j LEFT JOIN typed t ON t.record_id = j.record_id AND j.reject_reason IS NULL
