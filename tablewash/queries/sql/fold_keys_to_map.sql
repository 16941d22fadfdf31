-- uses: scrape_cells
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY record_no) AS key_count FROM scrape_cells)
SELECT
    record_no,
    field AS label,
    cell_text AS alt_title,
    (key_count - count(*) OVER (PARTITION BY record_no))::INTEGER AS other_keys
FROM sized
WHERE field IN (
    'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
    'Japanese', 'Literally', 'Mandarin', 'McCune-Reischauer', 'McCune–Reischauer',
    'Original title', 'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified',
    'Traditional', 'Yiddish'
)
