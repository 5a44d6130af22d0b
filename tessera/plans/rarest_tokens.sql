-- The twenty least frequent tokens, before and after dropping tokens seen once.
WITH posts_p AS (
  SELECT path, text, split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS topic FROM posts
), tok_occ AS (
  SELECT path, split, topic, lower(t) AS token FROM (
    SELECT path, split, topic, unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS t FROM posts_p)
  WHERE t <> '' AND NOT regexp_matches(t, '[0-9]')
), tc AS (SELECT token, count(*) AS n FROM tok_occ GROUP BY token), s1 AS (SELECT * FROM tc), s2 AS (SELECT * FROM tc WHERE NOT list_contains(['the','a','an','of','or','in','for','by','on','but','is','not','with','as','was','if','they','are','this','and','it','have','from','at','my','be','that','to'], token)),
s3 AS (SELECT * FROM s2 WHERE length(token) >= 2)
SELECT * FROM (
  SELECT 'min_length' AS stage, CAST(row_number() OVER (ORDER BY n, token) AS INTEGER) AS rank, token, n FROM s3
  UNION ALL SELECT 'no_rare', CAST(row_number() OVER (ORDER BY n, token) AS INTEGER), token, n FROM s3 WHERE n >= 2
) WHERE rank <= 20
