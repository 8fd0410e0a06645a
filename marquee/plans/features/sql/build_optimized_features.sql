-- uses: dumped_values
WITH stripped AS (
    SELECT export_id, column_name, coalesce([
        regexp_replace(lower(item ->> '$'), '[^a-z0-9]', '', 'g')
        FOR item IN json_extract(doc, '$[*]')[1:CASE column_name WHEN 'keywords' THEN 10 ELSE 5 END]
        IF json_type(item) = 'VARCHAR'], []) AS names
    FROM dumped_values
), stop AS (
    SELECT coalesce(list(word), []) AS words FROM lexicon WHERE light_stop
), parts AS (
    SELECT e.export_id, movie_id,
           [x FOR x IN regexp_extract_all(lower(replace(coalesce(overview, ''), 'İ', 'i ')), '[a-z0-9]+')
              IF length(x) > 2 AND NOT list_contains(stop.words, x)] AS tokens,
           [x FOR x IN c.names IF length(x) > 1] AS people,
           [x FOR x IN k.names IF length(x) > 1] AS topics
    FROM stop, movie_exports e
    JOIN stripped c ON c.export_id = e.export_id AND c.column_name = 'movie_cast'
    JOIN stripped k ON k.export_id = e.export_id AND k.column_name = 'keywords'
)
SELECT export_id, movie_id,
       coalesce(array_to_string(repeat(tokens, 3) || people || repeat(topics, 2), ' '), '') AS tags,
       length(tags)::INT AS tags_length, len(people)::INT AS cast_count, len(topics)::INT AS keyword_count,
       (len(tokens) > 0)::INT + (len(people) > 0)::INT + (len(topics) > 0)::INT AS completeness
FROM parts
