-- Each user's first ten ratings in time order are test.
WITH valid AS (
  SELECT user_id, film_id, rating, rated_at FROM film_ratings WHERE rating BETWEEN 1 AND 5
), cur AS (
  SELECT user_id, film_id, CAST(rating AS DOUBLE) AS rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM valid) WHERE rn = 1
)
SELECT user_id, film_id, rating, CAST(pos AS INTEGER) AS position,
       CASE WHEN pos BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at ASC NULLS FIRST, film_id) AS pos
      FROM cur)
