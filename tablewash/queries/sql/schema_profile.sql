-- uses: scrape_objects, scrape_cells
SELECT
    field,
    count(*) AS present_count,
    (SELECT count(*) FROM scrape_objects) - count(*) AS absent_count,
    count(*) FILTER (kind = 'null') AS null_count,
    count(*) FILTER (kind = 'string') AS string_count,
    count(*) FILTER (kind = 'list') AS list_count,
    count(*) FILTER (kind = 'number') AS number_count,
    count(*) FILTER (kind = 'boolean') AS boolean_count,
    count(*) FILTER (kind = 'object') AS object_count
FROM scrape_cells
GROUP BY field
