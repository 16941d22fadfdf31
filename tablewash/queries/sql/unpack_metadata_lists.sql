-- uses: dedup_catalog
WITH cells AS (
    SELECT
        movie_id,
        column_name,
        regexp_extract_all(cell, $$'name': ('[^']*'|"[^"]*")$$, 1) AS hits
    FROM (
        UNPIVOT (SELECT movie_id, m.* FROM dedup_catalog JOIN film_metadata AS m USING (row_no))
        ON genres, production_companies, production_countries, spoken_languages
        INTO NAME column_name VALUE cell
    )
), entries AS (
    SELECT movie_id, column_name, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
    FROM cells
)
SELECT movie_id, column_name, hit[2:-2] AS entry_name, min(place)::INTEGER AS place
FROM entries
WHERE length(hit) > 2
GROUP BY movie_id, column_name, entry_name
