-- uses: merged_cells, known_forms
WITH found AS (
    SELECT
        record_no,
        nullif(regexp_extract(cell_text, (
            SELECT string_agg(pattern, '|' ORDER BY place)
            FROM known_forms
            WHERE field = 'Release date'
        )), '') AS token
    FROM merged_cells
    WHERE field = 'Release date' AND cell_text IS NOT NULL
)
SELECT
    record_no,
    token,
    CASE
        WHEN regexp_extract(token, '\d{4}') = '0000' THEN NULL
        WHEN length(token) = 4 THEN TRY_CAST(token || '-01-01' AS DATE)
        WHEN regexp_matches(token, '^\d')
            THEN TRY_CAST(concat_ws('-', token[1:4], token[6:7], token[9:10]) AS DATE)
        ELSE try_strptime(regexp_replace(token, '[^\w,]', ' ', 'g'), ['%B %d, %Y', '%B %Y'])::DATE
    END AS release_date
FROM found
