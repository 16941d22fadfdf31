-- Every row of the live feed with its verdict.
SELECT
    *,
    CASE
        WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL
            THEN 'missing_field'
        WHEN rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'off_scale'
        WHEN rated_at < 0 OR rated_at > epoch(received_at) THEN 'bad_time'
        ELSE 'valid'
    END AS verdict
FROM rating_feed
