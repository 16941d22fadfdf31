-- uses: clean_wiki, clean_metadata
-- The film table, with the metadata row behind each film.
SELECT
    row_no, imdb_id, id AS kaggle_id, m.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url, imdb_link,
    if(runtime = 0, running_time, runtime) AS runtime,
    if(m.budget = 0, w.budget, m.budget) AS budget,
    if(revenue = 0, box_office, revenue) AS revenue,
    m.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
    spoken_languages, country, production_companies, production_countries, distributor, producers,
    director, starring, cinematography, editors, writers, composers, based_on
FROM clean_wiki AS w JOIN clean_metadata AS m USING (imdb_id)
