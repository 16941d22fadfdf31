-- uses: reconcile_sources, clean_metadata
WITH known AS (
    SELECT r.*, (year(release_date) // 10 * 10)::INTEGER AS decade, ln(resolved) AS magnitude
    FROM reconcile_sources AS r JOIN clean_metadata USING (row_no)
    WHERE resolved > 0 AND isfinite(resolved)
),
placed AS (
    SELECT
        *,
        quantile_cont(magnitude, 0.25) OVER peers AS q25,
        quantile_cont(magnitude, 0.5) OVER peers AS q50,
        quantile_cont(magnitude, 0.75) OVER peers AS q75
    FROM known
    WINDOW peers AS (PARTITION BY measure, decade)
)
SELECT row_no, imdb_id, decade, measure, resolved, supplier, exp(q50) AS typical_value
FROM placed
WHERE magnitude < q25 - 3 * (q75 - q25) OR magnitude > q75 + 3 * (q75 - q25)
