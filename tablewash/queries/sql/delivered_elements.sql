-- The elements of the later scrape's files that are complete JSON arrays.
SELECT
    file_no,
    element.key::INTEGER AS element_no,
    element.type = 'OBJECT' AS is_object,
    element.value::VARCHAR AS record_json,
    row_number() OVER (ORDER BY file_no, element.key::INTEGER) AS record_no
FROM (
    SELECT file_no, file_text
    FROM wiki_files
    WHERE CASE WHEN json_valid(file_text) THEN json_type(file_text) = 'ARRAY' END
), json_each(file_text) AS element
