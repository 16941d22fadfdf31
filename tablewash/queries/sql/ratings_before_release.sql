-- uses: dated_ratings, dedup_catalog
SELECT
    movie_id,
    release_date,
    min(rated_on) FILTER (rated_at > 0) AS first_rated_on,
    count(*) FILTER (rated_at > 0 AND rated_on < release_date) AS early_count,
    count(*) FILTER (rated_at = 0) AS undated_count,
    count(*) AS rating_count
FROM dated_ratings JOIN dedup_catalog USING (movie_id)
GROUP BY movie_id, release_date
HAVING early_count > 0
