-- uses: scrape_cells
SELECT record_no, field, len(elements)::INTEGER AS element_count, cell_text
FROM scrape_cells
WHERE kind = 'list'
