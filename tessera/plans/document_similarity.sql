-- Cosine of TF-IDF vectors for pairs of probe posts.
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
), htf AS (
  SELECT path, CAST(CAST(('0x' || substr(md5(tok), 1, 8)) AS UBIGINT) % 262144 AS INTEGER) AS bucket,
         CAST(count(*) AS DOUBLE) AS tf
  FROM (SELECT path, unnest(tokens) AS tok FROM tokenized) GROUP BY ALL
), ntrain AS (SELECT count(*) AS n FROM posts_p WHERE split = 'board-train'
), idf AS (
  SELECT bucket, count(DISTINCT h.path) AS df, ln(((SELECT n FROM ntrain) + 1.0) / (count(DISTINCT h.path) + 1.0)) AS idf
  FROM htf h JOIN posts_p p ON h.path = p.path WHERE p.split = 'board-train' AND h.tf > 0 GROUP BY bucket
), tfidf AS (
  SELECT h.path, h.bucket, h.tf * coalesce(i.idf, ln((SELECT n FROM ntrain) + 1.0)) AS weight
  FROM htf h LEFT JOIN idf i ON h.bucket = i.bucket
), cand AS (
  SELECT p.path, p.topic FROM posts_p p WHERE p.split = 'board-train' AND p.path IN (SELECT path FROM tfidf)
), probes AS (
  SELECT path, topic FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY path) AS rn FROM cand) WHERE rn <= 2
), pw AS (SELECT t.* FROM tfidf t WHERE t.path IN (SELECT path FROM probes)
), norms AS (SELECT path, sqrt(sum(weight * weight)) AS norm FROM pw GROUP BY path
), dots AS (
  SELECT a.path AS a_path, b.path AS b_path, sum(a.weight * b.weight) AS dot
  FROM pw a JOIN pw b ON a.bucket = b.bucket AND a.path < b.path GROUP BY ALL
)
SELECT a.path AS a_path, b.path AS b_path, a.topic = b.topic AS same_topic,
       CASE WHEN na.norm * nb.norm = 0 THEN NULL ELSE coalesce(d.dot, 0) / (na.norm * nb.norm) END AS cosine
FROM probes a JOIN probes b ON a.path < b.path
LEFT JOIN dots d ON d.a_path = a.path AND d.b_path = b.path
LEFT JOIN norms na ON na.path = a.path LEFT JOIN norms nb ON nb.path = b.path
