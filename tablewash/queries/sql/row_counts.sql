-- uses: select_film_records, join_inner_suffixed, drop_conflicting_rows
SELECT 'wiki_raw' AS stage, count(*) AS row_count FROM wiki_records
UNION ALL
SELECT 'wiki_director_and_link', count(*)
FROM select_film_records WHERE verdict IN ('series', 'duplicate', 'kept')
UNION ALL
SELECT 'wiki_no_series', count(*) FROM select_film_records WHERE verdict IN ('duplicate', 'kept')
UNION ALL
SELECT 'wiki_deduplicated', count(*) FROM select_film_records WHERE verdict = 'kept'
UNION ALL
SELECT 'metadata_raw', count(*) FROM film_metadata
UNION ALL
SELECT 'metadata_not_adult', count(*) FROM film_metadata WHERE adult = 'False'
UNION ALL
SELECT 'matched', count(*) FROM join_inner_suffixed
UNION ALL
SELECT 'matched_no_conflict', count(*) FROM drop_conflicting_rows
UNION ALL
SELECT 'ratings_raw', count(*) FROM ratings
