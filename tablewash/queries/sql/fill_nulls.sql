-- uses: select_columns
SELECT row_no, imdb_id, coalesce(COLUMNS(* EXCLUDE (row_no, imdb_id)), 0) FROM select_columns
