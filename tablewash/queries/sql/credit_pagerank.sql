-- uses: film_credits
WITH RECURSIVE edges AS (
    SELECT 'person ' || person AS node, 'film ' || imdb_id AS neighbour FROM film_credits
    UNION
    SELECT 'film ' || imdb_id, 'person ' || person FROM film_credits
), scores (step, node, degree, node_count, score) AS (
    SELECT 0, node, count(*), count(*) OVER (), 1 / count(*) OVER () FROM edges GROUP BY node
    UNION ALL
    SELECT step + 1, neighbour, count(*), node_count, 0.15 / node_count + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (node)
    WHERE step < 20
    GROUP BY step, neighbour, node_count
)
SELECT substr(node, 8) AS person, degree AS film_count, score
FROM scores
WHERE step = 20 AND node LIKE 'person %'
