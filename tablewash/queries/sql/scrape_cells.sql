-- uses: scrape_objects
-- One row per record and key, with the value's kind, its elements and its text.
SELECT *, CASE WHEN kind <> 'null' THEN coalesce(array_to_string(elements, ' '), '') END AS cell_text
FROM (
    SELECT
        record_no,
        entry.key AS field,
        entry.value::VARCHAR AS cell_json,
        CASE entry.type
            WHEN 'NULL' THEN 'null'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'list'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'BOOLEAN' THEN 'boolean'
            ELSE 'number'
        END AS kind,
        CASE entry.type
            WHEN 'NULL' THEN NULL
            WHEN 'ARRAY' THEN json_extract_string(entry.value, '$[*]')
            ELSE [json_extract_string(entry.value, '$')]
        END AS elements
    FROM scrape_objects, json_each(record_json) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY record_no, entry.key)
)
