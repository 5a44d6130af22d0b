-- Current ratings with the film title, null when the film has no title row.
WITH valid AS (
  SELECT user_id, film_id, rating, rated_at FROM film_ratings WHERE rating BETWEEN 1 AND 5
), cur AS (
  SELECT user_id, film_id, CAST(rating AS DOUBLE) AS rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM valid) WHERE rn = 1
)
SELECT c.user_id, c.film_id, c.rating, t.title
FROM cur c LEFT JOIN film_titles t ON c.film_id = t.film_id
