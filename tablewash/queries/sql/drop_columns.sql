-- uses: clean_wiki
SELECT * EXCLUDE (title, running_time, budget, box_office, release_date, languages, companies)
FROM clean_wiki
