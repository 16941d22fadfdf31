-- uses: dated_ratings
SELECT
    movie_id,
    rated_on,
    count(*) AS rating_count,
    coalesce(sum(count(*)) OVER (
        PARTITION BY movie_id ORDER BY rated_on
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS prior_count,
    avg(rating) AS mean_rating
FROM dated_ratings
GROUP BY movie_id, rated_on
QUALIFY rating_count >= 10 AND 28 * rating_count >= 10 * prior_count
