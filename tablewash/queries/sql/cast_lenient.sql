-- uses: typed_exports
SELECT source_no AS row_no, revenue, runtime, vote_average, vote_count
FROM typed_exports
WHERE source_table = 'film_metadata'
