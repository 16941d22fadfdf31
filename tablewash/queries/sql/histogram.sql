WITH finite AS (
    SELECT rating FROM ratings WHERE isfinite(rating)
), bins AS (
    SELECT
        unnest(range(10))::INTEGER AS bin_no,
        min(rating) - if(min(rating) = max(rating), 0.5, 0) AS lo,
        max(rating) + if(min(rating) = max(rating), 0.5, 0) AS hi
    FROM finite
    HAVING count(*) > 0
)
SELECT
    bin_no,
    lo + bin_no * (hi - lo) / 10 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 10 AS upper_edge,
    (SELECT count(*) FROM finite WHERE least(floor(10 * (rating - lo) / (hi - lo)), 9) = bin_no)
        AS row_count
FROM bins
