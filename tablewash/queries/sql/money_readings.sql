-- uses: collapse_ranges
-- Every money text read by its field's rule, and box-office texts also with ranges resolved.
-- RE2 has no lookahead, so "not followed by ' million'" is spelt out letter by letter.
WITH cleaned AS (
    SELECT
        record_no,
        field,
        true AS is_default,
        if(field = 'Budget', regexp_replace(collapsed, '\[\d+\][\s\v\x85\pZ]*', '', 'g'), cell_text)
            AS cleaned
    FROM collapse_ranges
    UNION ALL
    SELECT record_no, field, false, collapsed FROM collapse_ranges WHERE field = 'Box office'
), found AS (
    SELECT *, regexp_extract(
        cleaned,
        '(?i)(\$[\s\v\x85\pZ]*\d+\.?\d*[\s\v\x85\pZ]*[mb]illi?on)'
        || '|(\$[\s\v\x85\pZ]*\d{1,3}(?:[,.]\d{3})+)(?:$|[^\s\v\x85\pZ]|[\s\v\x85\pZ]'
        || '(?:$|[^mb]|[mb](?:$|[^i]|i(?:$|[^l]|l(?:$|[^l]|l(?:$|[^i]|i(?:$|[^o]|o(?:$|[^n]))))))))',
        ['scaled', 'grouped']
    ) AS hit
    FROM cleaned
)
SELECT
    * EXCLUDE (hit),
    nullif(concat(hit.scaled, hit.grouped), '') AS token,
    TRY_CAST(regexp_replace(token, '[^0-9.]', '', 'g') AS DOUBLE)
        * CASE WHEN token ILIKE '%m%' THEN 1e6 WHEN token ILIKE '%b%' THEN 1e9 ELSE 1 END AS amount
FROM found
