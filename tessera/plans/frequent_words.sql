-- Words seen more than twenty times.
WITH word_occ AS (
  SELECT w AS word FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS w FROM posts) WHERE w <> ''
), wc AS (SELECT word, count(*) AS n FROM word_occ GROUP BY word)
SELECT word, n FROM wc WHERE n > 20
