-- uses: measure_values
SELECT
    row_no,
    imdb_id,
    measure,
    if(own = 0, scraped, own) AS resolved,
    CASE WHEN resolved IS NULL THEN 'none' WHEN own = 0 THEN 'wiki' ELSE 'metadata' END AS supplier
FROM measure_values
