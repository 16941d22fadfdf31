-- uses: join_inner_suffixed
SELECT row_no, record_no, imdb_id, title_kaggle, release_date_kaggle
FROM join_inner_suffixed
WHERE release_date_wiki IS NULL
