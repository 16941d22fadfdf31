-- uses: dated_ratings
WITH months AS (
    SELECT movie_id, date_trunc('month', rated_on)::DATE AS month_start, rating FROM dated_ratings
)
SELECT
    movie_id,
    month_start,
    count(*) AS rating_count,
    avg(rating) AS mean_rating,
    (sum(count(*)) OVER so_far)::BIGINT AS running_count,
    sum(sum(rating)) OVER so_far / running_count AS running_mean
FROM months
GROUP BY movie_id, month_start
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
