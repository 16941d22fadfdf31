-- The ratings with a user, a film and a value on the scale.
SELECT *
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
