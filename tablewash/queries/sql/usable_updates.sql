-- uses: typed_exports, validate_metadata
-- The later exports that can be placed and read.
SELECT id AS movie_id, source_no AS update_no, *
FROM typed_exports ANTI JOIN validate_metadata USING (source_table, source_no)
WHERE source_table = 'metadata_updates' AND exported_at IS NOT NULL AND id IS NOT NULL
