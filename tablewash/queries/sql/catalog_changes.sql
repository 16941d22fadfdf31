-- uses: dedup_catalog, metadata_upsert
SELECT movie_id, 'added' AS change, NULL::VARCHAR[] AS changed_columns
FROM metadata_upsert ANTI JOIN dedup_catalog USING (movie_id)
UNION ALL
SELECT movie_id, 'removed', NULL FROM dedup_catalog ANTI JOIN metadata_upsert USING (movie_id)
UNION ALL
SELECT movie_id, 'changed', differing
FROM (
    SELECT movie_id, list_filter(
        [
            'imdb_id', 'title', 'original_language', 'release_date', 'budget', 'revenue', 'runtime',
            'popularity', 'vote_average', 'vote_count'
        ],
        lambda name: (to_json(earlier) ->> name) IS DISTINCT FROM (to_json(later) ->> name)
    ) AS differing
    FROM dedup_catalog AS earlier JOIN metadata_upsert AS later USING (movie_id)
)
WHERE len(differing) > 0
