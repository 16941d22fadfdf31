-- uses: merged_cells
SELECT
    record_no,
    nullif(hit.hours, '') AS hours_text,
    nullif(hit.extra, '') AS extra_text,
    nullif(hit.minutes, '') AS minutes_text,
    coalesce(
        nullif(minutes_text::DOUBLE, 0),
        60 * coalesce(hours_text::DOUBLE, 0) + coalesce(extra_text::DOUBLE, 0)
    ) AS running_time
FROM (
    SELECT record_no, regexp_extract(
        cell_text,
        '(\d+)[\s\v\x85\pZ]*ho?u?r?s?[\s\v\x85\pZ]*(\d*)|(\d+)[\s\v\x85\pZ]*m',
        ['hours', 'extra', 'minutes']
    ) AS hit
    FROM merged_cells
    WHERE field = 'Running time' AND cell_text IS NOT NULL
)
