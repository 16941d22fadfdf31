-- uses: valid_ratings, dated_ratings, rating_bursts
WITH one_film_users AS (
    SELECT user_id FROM valid_ratings GROUP BY user_id HAVING count(DISTINCT movie_id) = 1
),
suspect AS (
    SELECT movie_id, count(*) AS suspect_count, sum(rating) AS suspect_sum
    FROM dated_ratings
    SEMI JOIN rating_bursts USING (movie_id, rated_on)
    SEMI JOIN one_film_users USING (user_id)
    GROUP BY movie_id
)
SELECT
    movie_id,
    count(*) AS rating_count,
    avg(rating) AS mean_rating,
    suspect_count,
    (sum(rating) - suspect_sum) / nullif(count(*) - suspect_count, 0) AS trusted_mean
FROM valid_ratings JOIN suspect USING (movie_id)
GROUP BY movie_id, suspect_count, suspect_sum
