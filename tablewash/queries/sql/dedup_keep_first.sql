SELECT row_no, imdb_id, id, title
FROM film_metadata
QUALIFY row_no = min(row_no) OVER (PARTITION BY imdb_id)
