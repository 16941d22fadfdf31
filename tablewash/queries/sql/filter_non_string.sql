-- uses: kept_cells
SELECT record_no, kind, if(kind = 'list', len(elements), NULL)::INTEGER AS element_count, cell_text
FROM kept_cells
WHERE field = 'Box office' AND kind NOT IN ('string', 'null')
