SELECT column_name, total_rows - filled AS null_count, total_rows
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM movies)
UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
