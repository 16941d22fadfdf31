-- The rows of the full export and of the later ones, still as text.
SELECT 'film_metadata' AS source_table, row_no AS source_no, * EXCLUDE (row_no)
FROM film_metadata
UNION ALL BY NAME
SELECT 'metadata_updates' AS source_table, update_no AS source_no, * EXCLUDE (update_no)
FROM metadata_updates
