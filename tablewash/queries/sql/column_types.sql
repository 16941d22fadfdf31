-- uses: clean_metadata
WITH described AS (
    SELECT count(*) AS total, struct_pack(
        data_type := lower(typeof(any_value(COLUMNS(* EXCLUDE (row_no))))),
        filled := count(COLUMNS(* EXCLUDE (row_no)))
    )
    FROM clean_metadata
)
SELECT
    column_name,
    replace(facts.data_type, 'varchar', 'string') AS data_type,
    total - facts.filled AS null_count,
    facts.filled AS filled_count
FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE facts)
