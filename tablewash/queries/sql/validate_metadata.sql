-- uses: exported_rows, exported_cells
SELECT source_table, source_no, column_name, raw_text
FROM exported_cells JOIN exported_rows USING (source_table, source_no)
WHERE adult = 'False' AND trim(raw_text, ' ') <> '' AND CASE
    WHEN column_name IN ('id', 'budget') THEN as_integer IS NULL
    WHEN column_name = 'popularity' THEN as_decimal IS NULL
    WHEN column_name = 'release_date' THEN as_date IS NULL
END
