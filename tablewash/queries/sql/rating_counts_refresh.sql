-- uses: pivot_counts
-- reads: log_and_feed as ratings
SELECT * FROM pivot_counts
