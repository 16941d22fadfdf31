-- uses: scrape_cells
-- reads: delivered_records as wiki_records
SELECT * FROM scrape_cells
