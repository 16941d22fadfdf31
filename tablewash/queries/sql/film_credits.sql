-- uses: clean_wiki
WITH listed AS (
    SELECT imdb_id, trade, unnest(people) AS name, generate_subscripts(people, 1) AS place
    FROM (
        UNPIVOT clean_wiki
        ON director, writers, producers, starring, cinematography, editors, composers
        INTO NAME trade VALUE people
    )
)
SELECT
    imdb_id,
    trade,
    trim(
        regexp_replace(regexp_replace(name, '\[[0-9]+\]', '', 'g'), '[\s\v\x85\pZ]+', ' ', 'g'), ' '
    ) AS person,
    min(place)::INTEGER AS billing
FROM listed
WHERE imdb_id IS NOT NULL AND person <> ''
GROUP BY ALL
