-- uses: exported_rows, exported_cells
-- Every exported row with its types; empty and unreadable text is null.
WITH numbers AS (
    SELECT
        source_table,
        source_no,
        any_value(as_integer) FILTER (column_name = 'id') AS id,
        any_value(as_integer) FILTER (column_name = 'budget') AS budget,
        any_value(as_integer) FILTER (column_name = 'vote_count') AS vote_count,
        any_value(as_decimal) FILTER (column_name = 'popularity') AS popularity,
        any_value(as_decimal) FILTER (column_name = 'revenue') AS revenue,
        any_value(as_decimal) FILTER (column_name = 'runtime') AS runtime,
        any_value(as_decimal) FILTER (column_name = 'vote_average') AS vote_average,
        any_value(as_date) FILTER (column_name = 'release_date') AS release_date
    FROM exported_cells
    GROUP BY source_table, source_no
), texts AS (
    SELECT source_no, exported_at, nullif(COLUMNS(* EXCLUDE (source_no, exported_at)), '')
    FROM exported_rows
)
SELECT t.* REPLACE (
    n.id AS id,
    n.budget AS budget,
    n.vote_count AS vote_count,
    n.popularity AS popularity,
    n.revenue AS revenue,
    n.runtime AS runtime,
    n.vote_average AS vote_average,
    n.release_date AS release_date,
    coalesce(video = 'True', false) AS video
)
FROM texts AS t LEFT JOIN numbers AS n USING (source_table, source_no)
