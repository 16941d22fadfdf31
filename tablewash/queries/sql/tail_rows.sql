SELECT * FROM wiki_records ORDER BY record_no DESC LIMIT 5
