-- uses: select_film_records, merged_cells, normalize_money, normalize_dates, normalize_durations
SELECT
    record_no,
    imdb_id,
    any_value(cell_text) FILTER (field = 'url') AS url,
    any_value(cell_text) FILTER (field = 'imdb_link') AS imdb_link,
    any_value(cell_text) FILTER (field = 'title') AS title,
    any_value(amount) FILTER (field = 'Box office') AS box_office,
    any_value(amount) FILTER (field = 'Budget') AS budget,
    any_value(release_date) AS release_date,
    any_value(running_time) AS running_time,
    any_value(elements) FILTER (field = 'Director') AS director,
    any_value(elements) FILTER (field = 'Writer(s)') AS writers,
    any_value(elements) FILTER (field = 'Producer(s)') AS producers,
    any_value(elements) FILTER (field = 'Starring') AS starring,
    any_value(elements) FILTER (field = 'Cinematography') AS cinematography,
    any_value(elements) FILTER (field = 'Editor(s)') AS editors,
    any_value(elements) FILTER (field = 'Composer(s)') AS composers,
    any_value(elements) FILTER (field = 'Based on') AS based_on,
    any_value(elements) FILTER (field = 'Country') AS country,
    any_value(elements) FILTER (field = 'Distributor') AS distributor,
    any_value(elements) FILTER (field = 'Language') AS languages,
    any_value(elements) FILTER (field = 'Production company(s)') AS companies
FROM select_film_records
JOIN merged_cells USING (record_no)
LEFT JOIN normalize_money USING (record_no, field)
LEFT JOIN normalize_dates USING (record_no)
LEFT JOIN normalize_durations USING (record_no)
WHERE verdict = 'kept'
GROUP BY record_no, imdb_id
