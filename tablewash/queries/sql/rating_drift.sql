-- uses: valid_ratings, judged_feed
WITH earlier AS (
    SELECT movie_id, count(*) AS log_count, avg(rating) AS log_mean, var_samp(rating) AS log_var
    FROM valid_ratings
    GROUP BY movie_id
),
recent AS (
    SELECT movie_id, count(*) AS feed_count, avg(rating) AS feed_mean, var_samp(rating) AS feed_var
    FROM judged_feed
    WHERE verdict = 'valid'
    GROUP BY movie_id
)
SELECT
    movie_id, log_count, log_mean, feed_count, feed_mean,
    sqrt(log_var / log_count + feed_var / feed_count) AS standard_error,
    abs(feed_mean - log_mean) > greatest(3 * standard_error, 0.25) AS has_shifted
FROM earlier JOIN recent USING (movie_id)
WHERE log_count >= 10 AND feed_count >= 10
