-- uses: extract_key, scrape_cells, typed_exports
WITH RECURSIVE ties AS (
    SELECT imdb_id, 'page ' || nullif(cell_text, '') AS tie
    FROM extract_key AS k
    LEFT JOIN scrape_cells AS c ON c.record_no = k.record_no AND field = 'url' AND kind = 'string'
    WHERE imdb_id IS NOT NULL
    UNION
    SELECT imdb_id, 'film ' || id FROM typed_exports WHERE regexp_full_match(imdb_id, 'tt\d{7}')
), reached (imdb_id, other) AS (
    SELECT imdb_id, imdb_id FROM ties
    UNION
    SELECT reached.imdb_id, far.imdb_id
    FROM reached JOIN ties AS near ON near.imdb_id = other JOIN ties AS far USING (tie)
)
SELECT imdb_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY imdb_id
