-- uses: reconciled_films, log_and_feed
WITH counts AS (
    SELECT movie_id, if(rating = 0, 0, rating) AS stars, count(user_id) AS rating_count
    FROM log_and_feed
    WHERE movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY ALL
), headings AS (
    SELECT stars, row_number() OVER (ORDER BY stars)::INTEGER AS place FROM counts GROUP BY stars
)
SELECT
    imdb_id,
    kaggle_id,
    'rating_' || h.stars AS column_name,
    place,
    coalesce(rating_count, 0) AS rating_count
FROM reconciled_films
CROSS JOIN headings AS h
LEFT JOIN counts AS c ON movie_id = kaggle_id AND c.stars = h.stars
