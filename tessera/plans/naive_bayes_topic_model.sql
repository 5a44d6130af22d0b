-- Naive Bayes log priors and log terms per topic and bucket.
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
), tindex AS (
  SELECT topic, CAST(row_number() OVER (ORDER BY topic) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT topic FROM posts_p WHERE split = 'board-train')
), classes AS (
  SELECT t.topic, t.idx, (SELECT count(*) FROM posts_p p WHERE p.split = 'board-train' AND p.topic = t.topic) AS n_c
  FROM tindex t
), wcj AS (
  SELECT p.topic, w.bucket, sum(w.weight) AS w_cj FROM tfidf w JOIN posts_p p ON w.path = p.path
  WHERE p.split = 'board-train' GROUP BY ALL
), cls AS (
  SELECT c.topic, c.idx,
         ln((c.n_c + 0.1) / ((SELECT sum(n_c) FROM classes) + (SELECT count(*) FROM classes) * 0.1)) AS prior_log,
         coalesce((SELECT sum(w_cj) FROM wcj WHERE wcj.topic = c.topic), 0) + 262144 * 0.1 AS denom
  FROM classes c
), model AS (
  SELECT c.topic, c.idx, c.prior_log, w.bucket, ln((w.w_cj + 0.1) / c.denom) AS term_log
  FROM wcj w JOIN cls c ON w.topic = c.topic WHERE w.w_cj > 0
  UNION ALL
  SELECT topic, idx, prior_log, NULL, ln(0.1 / denom) FROM cls
)
SELECT topic, prior_log, bucket, term_log FROM model
