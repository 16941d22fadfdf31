-- uses: select_film_records, scrape_cells, dedup_catalog
-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
WITH pages AS (
    SELECT
        record_no,
        any_value(cell_text) FILTER (field = 'title' AND kind = 'string') AS title,
        any_value(TRY_CAST(cell_text AS INTEGER))
            FILTER (field = 'year' AND regexp_full_match(cell_json, '-?\d+')) AS page_year
    FROM select_film_records JOIN scrape_cells USING (record_no)
    WHERE imdb_id IS NULL AND verdict IN ('no_link', 'duplicate', 'kept')
    GROUP BY record_no
), pairs AS (
    SELECT
        record_no,
        movie_id,
        abs(year(release_date) - page_year)::INTEGER AS year_gap,
        lower(regexp_replace(trim(p.title, ' '), ' *\([^()]*\)$', '')) AS a,
        lower(regexp_replace(trim(f.title, ' '), ' *\([^()]*\)$', '')) AS b
    FROM pages AS p JOIN dedup_catalog AS f ON abs(year(release_date) - page_year) <= 1
), lettered AS (
    SELECT
        *,
        array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM pairs
    WHERE a <> '' AND b <> '' AND abs(length(a) - length(b)) <= 2
), best AS (
    SELECT
        record_no,
        movie_id,
        levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INTEGER AS edits,
        year_gap
    FROM lettered
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY edits, year_gap, movie_id) = 1
)
SELECT record_no, movie_id, edits, year_gap FROM pages LEFT JOIN best USING (record_no)
