-- uses: numbered_films
SELECT * EXCLUDE (row_no) FROM numbered_films
