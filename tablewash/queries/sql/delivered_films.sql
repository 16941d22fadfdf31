-- uses: clean_wiki
-- reads: delivered_records as wiki_records
SELECT * FROM clean_wiki
