-- uses: join_inner_suffixed
SELECT row_no, imdb_id, title_wiki, title_kaggle
FROM join_inner_suffixed
WHERE coalesce(title_wiki <> title_kaggle, true)
