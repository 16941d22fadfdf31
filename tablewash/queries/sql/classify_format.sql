-- uses: merged_cells, known_forms
SELECT
    record_no,
    field,
    cell_text,
    arg_min(form, place) FILTER (regexp_matches(cell_text, pattern)) AS form
FROM merged_cells JOIN known_forms USING (field)
WHERE cell_text IS NOT NULL
GROUP BY record_no, field, cell_text
