-- uses: clean_metadata
SELECT
    id AS movie_id, row_no, imdb_id, title, original_language, release_date, budget, revenue,
    runtime, popularity, vote_average, vote_count, count(*) OVER (PARTITION BY id) AS copies
FROM clean_metadata
WHERE id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
