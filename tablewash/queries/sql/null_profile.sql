WITH of_metadata AS (
    SELECT count(*) AS total, count(COLUMNS(* EXCLUDE (row_no))) FROM film_metadata
), of_ratings AS (
    SELECT count(*) AS total, count(COLUMNS(*))
    FROM (SELECT * REPLACE (nullif(rating, 'NaN'::DOUBLE) AS rating) FROM ratings)
)
SELECT 'film_metadata' AS source_table, column_name, total - filled_count AS null_count, filled_count
FROM (UNPIVOT of_metadata ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE filled_count)
UNION ALL
SELECT 'ratings', column_name, total - filled_count, filled_count
FROM (UNPIVOT of_ratings ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE filled_count)
