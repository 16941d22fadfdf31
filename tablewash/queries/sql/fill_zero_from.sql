-- uses: numbered_films
SELECT row_no, imdb_id, runtime, budget AS budget_kaggle, revenue FROM numbered_films
