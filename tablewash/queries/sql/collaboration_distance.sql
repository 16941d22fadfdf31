-- uses: film_credits
WITH RECURSIVE origin AS (
    SELECT person
    FROM film_credits
    GROUP BY person
    ORDER BY count(DISTINCT imdb_id) DESC, person
    LIMIT 1
), reached (person, distance) USING KEY (person) AS (
    SELECT person, 0 FROM origin
    UNION ALL
    SELECT DISTINCT other.person, distance + 1
    FROM reached
    JOIN film_credits AS own USING (person)
    JOIN film_credits AS other USING (imdb_id)
    WHERE other.person NOT IN (SELECT person FROM recurring.reached)
)
SELECT person, (SELECT person FROM origin) AS origin, distance
FROM (SELECT DISTINCT person FROM film_credits) LEFT JOIN reached USING (person)
