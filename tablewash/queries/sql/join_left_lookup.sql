-- uses: dedup_catalog, pivot_counts
SELECT movie_id, title, COLUMNS('^rating_\d_\d$')
FROM dedup_catalog LEFT JOIN pivot_counts USING (movie_id)
