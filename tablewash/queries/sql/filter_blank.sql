-- uses: join_inner_suffixed
SELECT row_no, m.imdb_id, record_no IS NOT NULL AS is_matched, title_wiki
FROM film_metadata AS m LEFT JOIN join_inner_suffixed USING (row_no)
WHERE adult = 'False' AND coalesce(title, '') = ''
