-- uses: scrape_cells, synonym_ranks
-- The cells that are left when every field takes its strongest key.
SELECT
    c.* REPLACE (coalesce(target, c.field) AS field),
    c.field AS source_key,
    target IS NOT NULL AS is_merged,
    count(*) OVER (PARTITION BY record_no, coalesce(target, c.field)) - 1 AS overwritten
FROM scrape_cells AS c
LEFT JOIN synonym_ranks AS s ON s.field = c.field
QUALIFY row_number() OVER (PARTITION BY record_no, coalesce(target, c.field) ORDER BY strength) = 1
