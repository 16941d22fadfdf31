-- uses: typed_exports
SELECT source_no AS row_no, * EXCLUDE (source_table, source_no, exported_at, adult)
FROM typed_exports
WHERE source_table = 'film_metadata' AND adult = 'False'
