WITH neighbours AS (SELECT *, lead(m) OVER (ORDER BY row_no) AS tail FROM film_metadata AS m)
SELECT
    row_no, adult, belongs_to_collection, budget, genres, homepage, id, imdb_id, original_language,
    original_title,
    concat(overview, chr(10), tail.adult) AS overview,
    tail.belongs_to_collection AS popularity,
    tail.budget AS poster_path,
    tail.genres AS production_companies,
    tail.homepage AS production_countries,
    tail.id AS release_date,
    tail.imdb_id AS revenue,
    tail.original_language AS runtime,
    tail.original_title AS spoken_languages,
    tail.overview AS status,
    tail.popularity AS tagline,
    tail.poster_path AS title,
    tail.production_companies AS video,
    tail.production_countries AS vote_average,
    tail.release_date AS vote_count
FROM neighbours AS head
WHERE coalesce(
        head.popularity, head.poster_path, head.production_companies, head.production_countries,
        head.release_date, head.revenue, head.runtime, head.spoken_languages, head.status,
        head.tagline, head.title, head.video, head.vote_average, head.vote_count
    ) IS NULL
    AND tail.adult NOT IN ('True', 'False')
    AND coalesce(
        tail.revenue, tail.runtime, tail.spoken_languages, tail.status, tail.tagline, tail.title,
        tail.video, tail.vote_average, tail.vote_count
    ) IS NULL
