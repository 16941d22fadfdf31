-- uses: clean_wiki, delivered_films, delivered_elements
SELECT imdb_id, file_no, title, box_office, budget, release_date, running_time
FROM (
    SELECT * FROM clean_wiki
    UNION ALL BY NAME
    SELECT f.*, file_no
    FROM delivered_films AS f
    JOIN delivered_elements USING (record_no)
    ANTI JOIN clean_wiki USING (imdb_id)
)
WHERE imdb_id IS NOT NULL
