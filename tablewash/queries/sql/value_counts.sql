-- uses: join_inner_suffixed
WITH cells AS (
    SELECT 'video' AS column_name, video AS cell_text
    FROM film_metadata
    WHERE adult = 'False' AND video <> ''
    UNION ALL
    SELECT 'original_language', original_language FROM join_inner_suffixed
)
SELECT
    column_name,
    row_number() OVER (
        PARTITION BY column_name ORDER BY count(*) DESC, cell_text NULLS LAST
    )::INTEGER AS place,
    cell_text,
    count(*) AS row_count
FROM cells
GROUP BY column_name, cell_text
