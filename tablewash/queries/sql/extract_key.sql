-- uses: scrape_cells
SELECT
    r.record_no,
    cell_text AS imdb_link,
    nullif(regexp_extract(cell_text, 'tt[0-9]{7}'), '') AS imdb_id
FROM wiki_records AS r
LEFT JOIN scrape_cells AS c ON c.record_no = r.record_no AND field = 'imdb_link' AND kind = 'string'
