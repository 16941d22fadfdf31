-- uses: clean_wiki, clean_metadata
SELECT
    row_no, record_no, imdb_id, id AS kaggle_id,
    w.title AS title_wiki, m.title AS title_kaggle,
    running_time, runtime,
    w.budget AS budget_wiki, m.budget AS budget_kaggle,
    box_office, revenue,
    w.release_date AS release_date_wiki, m.release_date AS release_date_kaggle,
    languages, original_language,
    companies, production_companies
FROM clean_wiki AS w JOIN clean_metadata AS m USING (imdb_id)
