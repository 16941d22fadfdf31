-- uses: reconciled_films, pivot_counts
SELECT f.*, coalesce(COLUMNS('^rating_\d_\d$'), 0)
FROM reconciled_films AS f LEFT JOIN pivot_counts ON movie_id = kaggle_id
