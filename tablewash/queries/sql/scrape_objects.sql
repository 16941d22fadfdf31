-- The records whose text is a JSON object.
SELECT record_no, record_json
FROM wiki_records
WHERE CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT' END
