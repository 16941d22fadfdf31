-- uses: exported_rows
-- Every non-null exported cell, with its value as each type that it fits.
SELECT
    *,
    CASE WHEN regexp_full_match(raw_text, ' *[+-]?\d+ *') THEN TRY_CAST(raw_text AS BIGINT) END
        AS as_integer,
    CASE
        WHEN regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(raw_text AS DOUBLE))
        THEN TRY_CAST(raw_text AS DOUBLE)
    END AS as_decimal,
    CASE
        WHEN regexp_full_match(raw_text, ' *\d{4}-\d\d-\d\d *') AND raw_text NOT LIKE '%0000-%'
        THEN TRY_CAST(raw_text AS DATE)
    END AS as_date
FROM (
    UNPIVOT (SELECT * EXCLUDE (exported_at) FROM exported_rows)
    ON COLUMNS(* EXCLUDE (source_table, source_no))
    INTO NAME column_name VALUE raw_text
)
