SELECT
    user_id,
    movie_id,
    rating,
    CASE WHEN rated_at BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(rated_at * 1000000)
    END AS rated_ts,
    year(rated_ts)::INTEGER AS rated_year
FROM ratings
