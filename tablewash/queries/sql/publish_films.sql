-- uses: reconciled_films
SELECT * FROM reconciled_films
