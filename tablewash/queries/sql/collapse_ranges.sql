-- uses: records_to_table
SELECT
    record_no,
    field,
    cell_text,
    regexp_replace(cell_text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS collapsed
FROM records_to_table
WHERE field IN ('Box office', 'Budget')
