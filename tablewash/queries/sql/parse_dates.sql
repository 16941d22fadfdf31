-- uses: typed_exports
SELECT row_no, m.release_date, t.release_date AS released_on
FROM film_metadata AS m
JOIN typed_exports AS t ON source_table = 'film_metadata' AND source_no = row_no
