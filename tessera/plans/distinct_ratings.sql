-- Distinct (user, film, rating) triples of the raw log.
SELECT DISTINCT user_id, film_id, rating FROM film_ratings
