-- uses: merged_cells
SELECT record_no, field, source_key, cell_text, overwritten::INTEGER AS overwritten
FROM merged_cells
WHERE is_merged
