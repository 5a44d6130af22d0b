-- Tokens seen fewer than two times in the training posts.
WITH posts_p AS (
  SELECT path, text, split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS topic FROM posts
), tok_occ AS (
  SELECT path, split, topic, lower(t) AS token FROM (
    SELECT path, split, topic, unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS t FROM posts_p)
  WHERE t <> '' AND NOT regexp_matches(t, '[0-9]')
), tc AS (SELECT token, count(*) AS n FROM tok_occ GROUP BY token), rare AS (SELECT token, count(*) AS n FROM tok_occ WHERE split = 'board-train' GROUP BY token HAVING count(*) < 2)
SELECT token, n FROM rare
