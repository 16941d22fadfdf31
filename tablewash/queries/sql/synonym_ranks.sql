-- Each merged field's keys, ranked from the strongest.
SELECT keys[-1] AS target, unnest(keys) AS field, generate_subscripts(keys, 1) AS strength
FROM (VALUES
    (['Theme music composer', 'Music by', 'Composer(s)']),
    (['Country of origin', 'Country']),
    (['Directed by', 'Director']),
    (['Distributed by', 'Distributor']),
    (['Edited by', 'Editor(s)']),
    (['Producer', 'Produced by', 'Producer(s)']),
    (['Productioncompany ', 'Productioncompanies ', 'Production company(s)']),
    (['Released', 'Release Date', 'Original release', 'Release date']),
    (['Length', 'Running time']),
    (['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by', 'Writer(s)'])
) AS lists (keys)
