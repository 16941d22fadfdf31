-- uses: judged_feed
SELECT *, sum(row_count) OVER (ORDER BY days_late) / sum(row_count) OVER () AS share_in
FROM (
    SELECT
        (received_at::DATE - DATE '1970-01-01' - rated_at // 86400)::INTEGER AS days_late,
        count(*) AS row_count
    FROM judged_feed
    WHERE verdict = 'valid'
    GROUP BY days_late
)
