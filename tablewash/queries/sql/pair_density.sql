-- uses: join_inner_suffixed, measure_values
WITH points AS (
    SELECT measure AS comparison, round(coalesce(scraped, 0)) AS x, round(coalesce(own, 0)) AS y
    FROM measure_values
    UNION ALL
    SELECT 'revenue_under_billion', round(box_office), round(coalesce(revenue, 0))
    FROM join_inner_suffixed
    WHERE box_office < 1e9
    UNION ALL
    SELECT
        'release_date',
        release_date_wiki - DATE '1970-01-01',
        release_date_kaggle - DATE '1970-01-01'
    FROM join_inner_suffixed
    WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
), binned AS (
    SELECT
        comparison,
        floor(20 * (x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0)) AS x_step,
        floor(20 * (y - min(y) OVER w) / nullif(max(y) OVER w - min(y) OVER w, 0)) AS y_step
    FROM points
    WINDOW w AS (PARTITION BY comparison)
)
SELECT
    comparison,
    least(coalesce(x_step, 0), 19)::INTEGER AS x_bin,
    least(coalesce(y_step, 0), 19)::INTEGER AS y_bin,
    count(*) AS pair_count
FROM binned
GROUP BY ALL
