-- Cleaned token sequence of every post.
WITH posts_p AS (
  SELECT path, text, split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS topic FROM posts
), tok_occ AS (
  SELECT path, split, topic, lower(t) AS token FROM (
    SELECT path, split, topic, unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS t FROM posts_p)
  WHERE t <> '' AND NOT regexp_matches(t, '[0-9]')
), rare AS (SELECT token, count(*) AS n FROM tok_occ WHERE split = 'board-train' GROUP BY token HAVING count(*) < 2), pieces AS (
  SELECT path, lst[i] AS token, i AS pos FROM (
    SELECT path, lst, generate_subscripts(lst, 1) AS i FROM (
      SELECT path, list_filter(list_transform(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), lambda x: lower(x)),
             lambda x: x <> '' AND NOT regexp_matches(x, '[0-9]') AND NOT list_contains(['the','a','an','of','or','in','for','by','on','but','is','not','with','as','was','if','they','are','this','and','it','have','from','at','my','be','that','to'], x)
                  AND length(x) >= 2) AS lst
      FROM posts_p))
), kept AS (
  SELECT p.path, p.token, p.pos FROM pieces p ANTI JOIN rare r ON p.token = r.token
), tokenized AS (
  SELECT pp.path, pp.topic, pp.split,
         coalesce((SELECT list(k.token ORDER BY k.pos) FROM kept k WHERE k.path = pp.path), []::VARCHAR[]) AS tokens
  FROM posts_p pp
)
SELECT path, topic, split, tokens FROM tokenized
