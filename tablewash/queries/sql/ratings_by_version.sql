-- uses: metadata_history, judged_feed
SELECT
    v.movie_id, version_no, imdb_id, title, valid_from, valid_to,
    count(rating) AS rating_count, avg(rating) AS mean_rating
FROM metadata_history AS v
LEFT JOIN judged_feed AS f
    ON verdict = 'valid'
    AND f.movie_id = v.movie_id
    AND rated_at >= coalesce(epoch(valid_from), '-infinity')
    AND rated_at < coalesce(epoch(valid_to), 'infinity')
GROUP BY ALL
