-- uses: valid_ratings, judged_feed
SELECT user_id, movie_id, rating, rated_at
FROM (
    SELECT * FROM valid_ratings WHERE rated_at IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM judged_feed WHERE verdict = 'valid'
)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
