-- uses: valid_ratings
-- The valid ratings of the years 1970 to 9999, with their UTC date.
SELECT *, DATE '1970-01-01' + (rated_at // 86400)::INTEGER AS rated_on
FROM valid_ratings
WHERE rated_at BETWEEN 0 AND 253402300799
