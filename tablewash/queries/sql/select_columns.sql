-- uses: join_inner_suffixed
SELECT row_no, imdb_id, runtime, running_time, budget_kaggle, budget_wiki, revenue, box_office
FROM join_inner_suffixed
