-- uses: kept_cells, fold_keys_to_map, select_film_records
WITH kept AS (
    SELECT * FROM select_film_records WHERE verdict = 'kept'
), cells AS (
    SELECT
        record_no,
        if(field IN (SELECT label FROM fold_keys_to_map), 'alt_titles', field) AS field,
        field IN (SELECT label FROM fold_keys_to_map) OR kind <> 'null' AS is_filled
    FROM kept_cells
    WHERE field <> 'imdb_id'
    UNION ALL
    SELECT record_no, 'imdb_id', imdb_id IS NOT NULL FROM kept
), counted AS (
    SELECT
        field,
        (SELECT count(*) FROM kept) AS row_count,
        count(DISTINCT record_no) FILTER (is_filled) AS filled
    FROM cells
    GROUP BY field
)
SELECT field, row_count, row_count - filled AS null_count, 10 * null_count < 9 * row_count AS kept
FROM counted
