-- uses: kept_cells, normalize_money, normalize_dates
SELECT record_no, field, cell_text
FROM kept_cells
LEFT JOIN normalize_money AS m USING (record_no, field)
LEFT JOIN normalize_dates AS d USING (record_no)
WHERE cell_text IS NOT NULL AND CASE
    WHEN field IN ('Box office', 'Budget') THEN m.token IS NULL
    WHEN field = 'Release date' THEN d.token IS NULL
    WHEN field = 'Running time' THEN NOT regexp_matches(cell_text, '(?i)^\d*[\s\v\x85\pZ]*m')
END
