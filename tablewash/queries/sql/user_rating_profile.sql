-- uses: valid_ratings
SELECT
    user_id,
    count(*) AS rating_count,
    count(DISTINCT movie_id) AS film_count,
    avg(rating) AS mean_rating,
    median(rating) AS median_rating,
    count(*) FILTER (rating IN (0.5, 5.0)) AS extreme_count,
    min(rated_at) AS first_rated_at,
    max(rated_at) AS last_rated_at
FROM valid_ratings
GROUP BY user_id
