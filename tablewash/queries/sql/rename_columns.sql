-- uses: clean_wiki, clean_metadata
SELECT row_no, m.title, url AS wikipedia_url, m.budget, m.release_date
FROM clean_wiki JOIN clean_metadata AS m USING (imdb_id)
