-- How often each tag strategy repeats overview, cast and keywords.
SELECT * FROM (VALUES
    ('equal_weight', 1, 1, 1), ('overview_heavy', 3, 1, 1), ('metadata_heavy', 1, 2, 2), ('keywords_heavy', 1, 1, 3)
) AS weights (strategy, overview_times, cast_times, keyword_times)
