-- uses: judged_feed
SELECT received_at::DATE AS received_on, verdict, count(*) AS row_count
FROM judged_feed
GROUP BY ALL
