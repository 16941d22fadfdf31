-- uses: merged_cells
SELECT
    field,
    cell_text
        .regexp_replace('\d+', '9', 'g')
        .regexp_replace('\pL+', 'a', 'g')
        .regexp_replace('[\s\v\x85\pZ]+', ' ', 'g') AS shape,
    count(*) AS cell_count,
    min(cell_text) AS example
FROM merged_cells
WHERE field IN ('Box office', 'Budget', 'Release date', 'Running time') AND cell_text IS NOT NULL
GROUP BY field, shape
