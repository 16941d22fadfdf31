-- uses: clean_metadata
SELECT row_no, id, budget, popularity, release_date FROM clean_metadata
