-- uses: join_inner_suffixed, filter_range
SELECT row_no, imdb_id, release_date_wiki, release_date_kaggle
FROM join_inner_suffixed ANTI JOIN filter_range USING (row_no)
