SELECT * FROM film_metadata ORDER BY row_no LIMIT 5
