-- By Unicode rules a dotted capital I becomes i and a combining dot; DuckDB's lower() leaves the dot out.
WITH pieces AS (
    SELECT id, flatten([
        CASE WHEN piece IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
             THEN [piece[1:3], piece[4:]] ELSE [piece] END
        FOR piece IN regexp_extract_all(lower(replace(overview, 'İ', 'i ')), '[a-z0-9]+')]) AS tokens
    FROM movies
), words AS (
    SELECT id, place, coalesce(nullif(lemma, ''), token) AS word
    FROM (SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM pieces)
    LEFT JOIN lexicon ON lexicon.word = token
    WHERE length(token) > 2 AND clean_stop IS NOT TRUE
)
SELECT id AS movie_id, coalesce(string_agg(word, ' ' ORDER BY place), '') AS overview_clean,
       count(word)::INT AS token_count
FROM movies LEFT JOIN words USING (id) GROUP BY id
