-- uses: scrape_objects, scrape_cells, extract_key
WITH judged AS (
    SELECT
        record_no,
        imdb_id,
        CASE
            WHEN record_no NOT IN (SELECT record_no FROM scrape_objects) THEN 'not_object'
            WHEN count(*) FILTER (field IN ('Director', 'Directed by')) = 0 THEN 'no_director'
            WHEN count(*) FILTER (field = 'imdb_link') = 0 THEN 'no_link'
            WHEN count(*) FILTER (field = 'No. of episodes') > 0 THEN 'series'
        END AS rejection
    FROM extract_key LEFT JOIN scrape_cells USING (record_no)
    GROUP BY record_no, imdb_id
), led AS (
    SELECT *, min(record_no) OVER (PARTITION BY rejection, imdb_id) AS first_no FROM judged
)
SELECT
    record_no,
    imdb_id,
    coalesce(rejection, if(record_no = first_no, 'kept', 'duplicate')) AS verdict,
    if(rejection IS NULL, first_no, NULL) AS kept_record_no
FROM led
