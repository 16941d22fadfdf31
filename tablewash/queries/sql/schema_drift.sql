-- uses: scrape_objects, scrape_cells, delivered_records, delivered_cells
WITH before AS (
    SELECT field, count(*) / (SELECT count(*) FROM scrape_objects) AS share, list(kind) AS kinds
    FROM scrape_cells
    GROUP BY field
), after AS (
    SELECT field, count(*) / (SELECT count(*) FROM delivered_records) AS share, list(kind) AS kinds
    FROM delivered_cells
    GROUP BY field
)
SELECT
    field,
    coalesce(before.share, 0) AS old_share,
    coalesce(after.share, 0) AS new_share,
    CASE
        WHEN before.share IS NULL THEN 'added'
        WHEN after.share IS NULL THEN 'removed'
        WHEN list_has_all(list_append(before.kinds, 'null'), after.kinds) THEN 'same'
        ELSE 'retyped'
    END AS drift
FROM before FULL JOIN after USING (field)
