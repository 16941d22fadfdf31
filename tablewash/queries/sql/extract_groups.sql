-- uses: records_to_table
SELECT
    record_no,
    field,
    cell_text,
    nullif(hit.a, '') AS currency,
    nullif(hit.b, '') AS number,
    nullif(hit.c, '') AS scale
FROM (
    SELECT *, regexp_extract(
        cell_text,
        '(?i)([$£€¥₹])[\s\v\x85\pZ]*(\d[\d,.]*)[\s\v\x85\pZ]*(thousand|[mb]illi?on|crore)?',
        ['a', 'b', 'c']
    ) AS hit
    FROM records_to_table
    WHERE field IN ('Box office', 'Budget')
)
