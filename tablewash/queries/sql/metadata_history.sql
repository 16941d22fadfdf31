-- uses: dedup_catalog, usable_updates
WITH states AS (
    SELECT movie_id, imdb_id, title, budget, revenue, NULL::TIMESTAMP AS valid_from
    FROM dedup_catalog
    UNION ALL
    SELECT movie_id, imdb_id, title, budget, revenue, exported_at
    FROM usable_updates
    WHERE adult = 'False'
    QUALIFY update_no = max(update_no) OVER (PARTITION BY movie_id, exported_at)
), openings AS (
    SELECT *
    FROM (SELECT *, json_array(imdb_id, title, budget, revenue)::VARCHAR AS state FROM states)
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    movie_id,
    (row_number() OVER in_order)::INTEGER AS version_no,
    imdb_id, title, budget, revenue, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
