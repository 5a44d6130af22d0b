-- The ten most frequent words, ties to the smaller word.
WITH word_occ AS (
  SELECT w AS word FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS w FROM posts) WHERE w <> ''
), wc AS (SELECT word, count(*) AS n FROM word_occ GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM wc ORDER BY n DESC, word LIMIT 10
