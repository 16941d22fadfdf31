-- All rows of the rating log and of the live feed.
SELECT * FROM ratings
UNION ALL
SELECT * EXCLUDE (received_at) FROM rating_feed
