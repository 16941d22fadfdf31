-- uses: kept_cells, known_forms
SELECT
    field,
    form,
    count(cell_text) AS cell_count,
    count(*) FILTER (regexp_matches(cell_text, pattern)) AS match_count
FROM known_forms LEFT JOIN kept_cells USING (field)
GROUP BY field, form
