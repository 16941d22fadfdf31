-- uses: scrape_cells
SELECT record_no, field, kind, cell_text FROM scrape_cells WHERE kind <> 'null'
