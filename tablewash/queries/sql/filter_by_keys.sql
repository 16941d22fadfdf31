-- uses: select_film_records, scrape_cells
SELECT
    record_no,
    any_value(cell_text) FILTER (field = 'title') AS title,
    count(*)::INTEGER AS key_count
FROM select_film_records JOIN scrape_cells USING (record_no)
WHERE verdict IN ('kept', 'duplicate')
GROUP BY record_no
