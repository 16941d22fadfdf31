-- uses: valid_ratings
WITH fans AS (
    SELECT movie_id, user_id, count(*) OVER (PARTITION BY movie_id) AS fan_count
    FROM (SELECT DISTINCT movie_id, user_id FROM valid_ratings WHERE rating >= 4)
), pairs AS (
    SELECT
        a.movie_id,
        b.movie_id AS other_movie_id,
        count(*) AS shared_fans,
        count(*) / (a.fan_count + b.fan_count - count(*)) AS similarity
    FROM fans AS a JOIN fans AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.fan_count, b.fan_count
    HAVING count(*) >= 3
)
SELECT
    movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id))::INTEGER
        AS place,
    other_movie_id, shared_fans, similarity
FROM pairs
QUALIFY place <= 10
