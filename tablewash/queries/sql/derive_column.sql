-- uses: records_to_table, normalize_money
SELECT record_no, cell_text, amount AS box_office
FROM wiki_records
LEFT JOIN (
    SELECT record_no, cell_text, amount
    FROM records_to_table JOIN normalize_money USING (record_no, field)
    WHERE field = 'Box office'
) USING (record_no)
