-- uses: clean_wiki, clean_metadata, join_inner_suffixed
WITH sides (link, id, is_left) AS (
    SELECT 'imdb_id', imdb_id, true FROM clean_wiki
    UNION ALL SELECT 'imdb_id', imdb_id, false FROM clean_metadata
    UNION ALL SELECT 'movie_id', kaggle_id::VARCHAR, true FROM join_inner_suffixed
    UNION ALL SELECT 'movie_id', movie_id::VARCHAR, false FROM ratings
), ids AS (
    SELECT
        link,
        id,
        count(*) FILTER (is_left) AS on_left,
        count(*) FILTER (NOT is_left) AS on_right,
        CASE
            WHEN id IS NULL THEN 'no_id'
            WHEN on_right = 0 THEN 'left_only'
            WHEN on_left = 0 THEN 'right_only'
            ELSE 'both'
        END AS coverage
    FROM sides
    GROUP BY link, id
), wanted AS (
    SELECT link, unnest(['both', 'left_only', 'right_only', 'no_id']) AS coverage
    FROM (VALUES ('imdb_id'), ('movie_id')) AS links (link)
)
SELECT
    link,
    coverage,
    count(id) AS id_count,
    count(id) FILTER (if(link = 'imdb_id', on_right, on_left) > 1) AS repeated_ids,
    coalesce(sum(on_left), 0)::BIGINT AS left_rows,
    coalesce(sum(on_right), 0)::BIGINT AS right_rows
FROM wanted LEFT JOIN ids USING (link, coverage)
GROUP BY link, coverage
