-- uses: dedup_catalog, valid_ratings
WITH scored AS (
    SELECT (year(release_date) // 10 * 10)::INTEGER AS decade, vote_average, 2 * avg(rating) AS score
    FROM dedup_catalog JOIN valid_ratings USING (movie_id)
    WHERE release_date IS NOT NULL AND vote_average > 0
    GROUP BY movie_id, release_date, vote_average
    HAVING count(*) >= 10
)
SELECT
    decade,
    count(*) AS film_count,
    avg(abs(score - vote_average)) AS mean_gap,
    nullif(corr(score, vote_average), 'NaN'::DOUBLE) AS correlation
FROM scored
GROUP BY decade
