-- uses: clean_wiki, delivered_films, clean_metadata, usable_updates, rating_counts_refresh
WITH pages AS (
    SELECT * FROM clean_wiki
    UNION ALL
    SELECT * FROM delivered_films ANTI JOIN clean_wiki USING (imdb_id)
), newest AS (
    SELECT *
    FROM (SELECT *, 'False' AS adult FROM clean_metadata UNION ALL BY NAME FROM usable_updates)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY exported_at DESC NULLS LAST, update_no DESC, row_no
    ) = 1
)
SELECT
    imdb_id, id AS kaggle_id, m.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url, imdb_link,
    if(runtime = 0, running_time, runtime) AS runtime,
    if(m.budget = 0, w.budget, m.budget) AS budget,
    if(revenue = 0, box_office, revenue) AS revenue,
    m.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
    spoken_languages, country, production_companies, production_countries, distributor, producers,
    director, starring, cinematography, editors, writers, composers, based_on,
    coalesce(COLUMNS('^rating_\d_\d$'), 0)
FROM pages AS w
JOIN newest AS m USING (imdb_id)
LEFT JOIN rating_counts_refresh AS c ON c.movie_id = id
WHERE adult = 'False' AND id IS NOT NULL
