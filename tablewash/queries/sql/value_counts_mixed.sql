-- uses: join_inner_suffixed, scrape_cells
SELECT coalesce(kind = 'list', false) AS is_list, languages, count(*) AS row_count
FROM join_inner_suffixed AS p
LEFT JOIN scrape_cells AS c ON c.record_no = p.record_no AND field = 'Language'
GROUP BY is_list, languages
