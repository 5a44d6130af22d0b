-- Five contiguous folds in (user_id, film_id) order; the first N mod 5 folds hold one more row.
WITH valid AS (
  SELECT user_id, film_id, rating, rated_at FROM film_ratings WHERE rating BETWEEN 1 AND 5
), cur AS (
  SELECT user_id, film_id, CAST(rating AS DOUBLE) AS rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM valid) WHERE rn = 1
)
, numbered AS (
  SELECT *, row_number() OVER (ORDER BY user_id, film_id) - 1 AS r, count(*) OVER () AS n FROM cur
), sized AS (
  SELECT *, n // 5 AS q, n % 5 AS m FROM numbered
)
SELECT user_id, film_id, rating,
       CAST(CASE WHEN r < (q + 1) * m THEN r // (q + 1) + 1
                 ELSE m + (r - (q + 1) * m) // q + 1 END AS INTEGER) AS fold
FROM sized
