-- uses: join_inner_suffixed
-- Both sources' values per pair and measure.
SELECT
    row_no,
    imdb_id,
    unnest(['runtime', 'budget', 'revenue']) AS measure,
    unnest([runtime, budget_kaggle, revenue]) AS own,
    unnest([running_time, budget_wiki, box_office]) AS scraped
FROM join_inner_suffixed
