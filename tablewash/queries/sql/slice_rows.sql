SELECT row_number() OVER (ORDER BY record_no) - 1 AS place, record_no, record_json
FROM wiki_records
QUALIFY place - least(3600, count(*) OVER () // 2) BETWEEN 0 AND 4
