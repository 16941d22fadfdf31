-- uses: dedup_catalog, unpack_metadata_lists, valid_ratings
WITH scores AS (
    SELECT
        movie_id,
        count(*) AS rating_count,
        (sum(rating) + 25 * (SELECT avg(rating) FROM valid_ratings)) / (count(*) + 25) AS score
    FROM valid_ratings
    GROUP BY movie_id
)
SELECT
    entry_name AS genre,
    (row_number() OVER (PARTITION BY entry_name ORDER BY score DESC, movie_id))::INTEGER AS place,
    movie_id, title, rating_count, score
FROM dedup_catalog JOIN scores USING (movie_id) JOIN unpack_metadata_lists USING (movie_id)
WHERE column_name = 'genres'
QUALIFY row_number() OVER (PARTITION BY entry_name ORDER BY score DESC, movie_id) <= 10
