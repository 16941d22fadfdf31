-- uses: join_inner_suffixed, scrape_cells
WITH of_metadata AS (
    SELECT count(DISTINCT [COLUMNS(* EXCLUDE (row_no))]) = 1
    FROM (SELECT * FROM film_metadata SEMI JOIN join_inner_suffixed USING (row_no))
    HAVING count(*) > 0
), cells AS (
    SELECT field, if(kind = 'null', NULL, cell_json) AS cell
    FROM join_inner_suffixed JOIN scrape_cells USING (record_no)
)
SELECT 'film_metadata' AS source_table, *
FROM (UNPIVOT of_metadata ON COLUMNS(*) INTO NAME column_name VALUE is_constant)
UNION ALL
SELECT
    'wiki_records',
    field,
    count(DISTINCT cell) + (count(cell) < (SELECT count(*) FROM join_inner_suffixed))::INTEGER = 1
FROM cells
GROUP BY field
