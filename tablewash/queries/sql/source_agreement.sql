-- uses: measure_values
WITH known AS (
    SELECT measure, if(own > 0, own, NULL) AS own, if(scraped > 0, scraped, NULL) AS scraped, row_no
    FROM measure_values
)
SELECT
    measure,
    count(row_no) FILTER (scraped IS NOT NULL AND own IS NOT NULL) AS both_known,
    count(row_no) FILTER (scraped IS NOT NULL AND own IS NULL) AS wiki_only,
    count(row_no) FILTER (scraped IS NULL AND own IS NOT NULL) AS metadata_only,
    count(row_no) FILTER (scraped IS NULL AND own IS NULL) AS neither_known,
    median(scraped / own) AS median_ratio,
    avg(abs(scraped - own)) AS mean_gap
FROM (SELECT unnest(['runtime', 'budget', 'revenue']) AS measure)
LEFT JOIN known USING (measure)
GROUP BY measure
