-- uses: numbered_films, film_credits, valid_ratings
WITH films AS (
    SELECT * FROM numbered_films QUALIFY row_no = min(row_no) OVER (PARTITION BY imdb_id)
), totals AS (
    SELECT movie_id, count(*) AS n, sum(rating) AS stars FROM valid_ratings GROUP BY movie_id
)
SELECT
    person,
    count(*) AS film_count,
    min(release_date) AS first_release,
    max(release_date) AS last_release,
    sum(revenue) AS total_revenue,
    coalesce(sum(n), 0)::BIGINT AS rating_count,
    sum(stars) / sum(n) AS mean_rating
FROM films
JOIN film_credits USING (imdb_id)
LEFT JOIN totals ON movie_id = kaggle_id
WHERE trade = 'director'
GROUP BY person
