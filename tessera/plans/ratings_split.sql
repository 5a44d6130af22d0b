-- Train/test split by MD5 of seed:user_id:film_id, test when the draw is at least 0.8.
WITH valid AS (
  SELECT user_id, film_id, rating, rated_at FROM film_ratings WHERE rating BETWEEN 1 AND 5
), cur AS (
  SELECT user_id, film_id, CAST(rating AS DOUBLE) AS rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM valid) WHERE rn = 1
)
SELECT user_id, film_id, rating,
       CASE WHEN CAST(('0x' || substr(md5('42:' || user_id || ':' || film_id), 1, 8)) AS UBIGINT)
                 / 4294967296.0 >= 0.8 THEN 'test' ELSE 'train' END AS split
FROM cur
