-- uses: numbered_films, reconcile_sources
SELECT
    (year(release_date) // 10 * 10)::INTEGER AS decade,
    count(*) AS film_count,
    count(*) FILTER (row_no IN (
        SELECT row_no FROM reconcile_sources WHERE supplier = 'wiki' AND measure <> 'runtime'
    )) AS filled_count,
    sum(budget) AS total_budget,
    sum(revenue) AS total_revenue,
    median(revenue / budget) AS median_return
FROM (SELECT * FROM numbered_films QUALIFY row_no = min(row_no) OVER (PARTITION BY imdb_id))
WHERE release_date IS NOT NULL AND budget > 0 AND revenue > 0
GROUP BY decade
