-- uses: delivered_elements
-- The later scrape in the shape of wiki_records.
SELECT record_no, record_json FROM delivered_elements WHERE is_object
