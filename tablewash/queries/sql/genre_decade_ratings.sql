-- uses: dedup_catalog, unpack_metadata_lists, valid_ratings
WITH films AS (
    SELECT f.movie_id, entry_name AS genre, (year(release_date) // 10 * 10)::INTEGER AS decade
    FROM dedup_catalog AS f
    LEFT JOIN unpack_metadata_lists AS g ON g.movie_id = f.movie_id AND column_name = 'genres'
), members AS (
    SELECT 'genre_decade' AS grain, genre, decade, movie_id FROM films
    UNION SELECT 'genre', genre, NULL, movie_id FROM films
    UNION SELECT 'decade', NULL, decade, movie_id FROM films
    UNION SELECT 'total', NULL, NULL, movie_id FROM films
)
SELECT
    grain,
    genre,
    decade,
    count(DISTINCT movie_id) AS film_count,
    count(rating) AS rating_count,
    avg(rating) AS mean_rating
FROM members LEFT JOIN valid_ratings USING (movie_id)
GROUP BY grain, genre, decade
