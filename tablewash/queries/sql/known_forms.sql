-- The layouts of each parsed field in order of preference, as RE2 patterns.
SELECT
    unnest(fields) AS field,
    place,
    form,
    pattern
        .replace('\s', '[\s\v\x85\pZ]')
        .replace('\S', '[^\s\v\x85\pZ]')
        .replace(
            'MONTH',
            '(?:January|February|March|April|May|June|July|August|September|October|November'
            || '|December)'
        ) AS pattern
FROM (VALUES
    (['Box office', 'Budget'], 1, 'scaled', '(?i)\$\s*\d+\.?\d*\s*[mb]illi?on'),
    (['Box office', 'Budget'], 2, 'grouped', '(?i)\$\s*\d{1,3}(?:[,.]\d{3})+($|\S|\s'
        || '($|[^mb]|[mb]($|[^i]|i($|[^l]|l($|[^l]|l($|[^i]|i($|[^o]|o($|[^n]))))))))'),
    (['Release date'], 1, 'full', 'MONTH\s[123]\d,\s\d{4}'),
    (['Release date'], 2, 'numeric', '\d{4}.[01]\d.[123]\d'),
    (['Release date'], 3, 'month', 'MONTH\s\d{4}'),
    (['Release date'], 4, 'year', '\d{4}'),
    (['Running time'], 1, 'minutes', '(?i)^\d*\s*minutes\n?$'),
    (['Running time'], 2, 'short', '(?i)^\d*\s*m')
) AS forms (fields, place, form, pattern)
