-- uses: records_to_table
SELECT
    record_no,
    field,
    cell_text,
    regexp_replace(cell_text, '\[\d+\][\s\v\x85\pZ]*', '', 'g') AS stripped
FROM records_to_table
WHERE field IN ('Box office', 'Budget')
