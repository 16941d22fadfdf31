-- uses: clean_metadata
WITH numbered AS (
    SELECT c.id AS movie_id, m.* EXCLUDE (id, adult)
    FROM film_metadata AS m JOIN clean_metadata AS c USING (row_no)
    WHERE c.id IS NOT NULL
), cells AS (
    SELECT *, first(text) OVER (PARTITION BY movie_id, column_name ORDER BY row_no) AS first_text
    FROM numbered
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (movie_id, row_no))))
)
SELECT
    movie_id,
    column_name,
    count(DISTINCT [text]) AS value_count,
    any_value(first_text) AS first_value,
    count(*) FILTER (text IS DISTINCT FROM first_text) AS dissenting_rows
FROM cells
GROUP BY movie_id, column_name
HAVING value_count > 1
