-- uses: merged_cells, select_film_records
-- The merged cells of the record that stands for each film.
SELECT merged_cells.*
FROM merged_cells JOIN select_film_records USING (record_no)
WHERE verdict = 'kept'
