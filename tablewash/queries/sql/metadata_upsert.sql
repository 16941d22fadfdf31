-- uses: dedup_catalog, usable_updates
WITH winners AS (
    SELECT *
    FROM usable_updates
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY exported_at DESC, update_no DESC) = 1
)
SELECT
    movie_id, imdb_id, title, original_language, release_date, budget, revenue, runtime, popularity,
    vote_average, vote_count, update_no, outcome
FROM (
    SELECT *, 'untouched' AS outcome FROM dedup_catalog ANTI JOIN winners USING (movie_id)
    UNION ALL BY NAME
    SELECT *, if(movie_id IN (SELECT movie_id FROM dedup_catalog), 'updated', 'inserted') AS outcome
    FROM winners
    WHERE adult = 'False'
)
