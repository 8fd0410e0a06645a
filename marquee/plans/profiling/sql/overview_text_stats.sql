SELECT count(*) AS overviews, coalesce(length(string_agg(overview, ' ')), 0) AS total_chars,
       avg(length(overview)) AS avg_chars, avg(len(regexp_extract_all(overview, '[^\t-\r\x{85}\pZ]+'))) AS avg_words
FROM movies WHERE overview IS NOT NULL
