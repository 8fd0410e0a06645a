SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(replace(overview, 'İ', 'i ')), '[\pL\pN_]+')) AS word FROM movies)
WHERE regexp_full_match(word, '[a-z]{4,}') GROUP BY word QUALIFY rank <= 20
