-- Each user's ten best current ratings with titles.
WITH valid AS (
  SELECT user_id, film_id, rating, rated_at FROM film_ratings WHERE rating BETWEEN 1 AND 5
), cur AS (
  SELECT user_id, film_id, CAST(rating AS DOUBLE) AS rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM valid) WHERE rn = 1
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, film_id, title, rating FROM (
  SELECT c.user_id, c.film_id, t.title, c.rating,
         row_number() OVER (PARTITION BY c.user_id
                            ORDER BY c.rating DESC, c.rated_at DESC NULLS LAST, c.film_id) AS rk
  FROM cur c LEFT JOIN film_titles t ON c.film_id = t.film_id)
WHERE rk <= 10
