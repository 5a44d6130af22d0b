-- Each post k times, k the Poisson(0.1) count at the MD5 draw of 42:path.
WITH RECURSIVE terms(j, term, cdf) AS (
  SELECT 0, exp(-0.1), exp(-0.1)
  UNION ALL
  SELECT j + 1, term * 0.1 / (j + 1), cdf + term * 0.1 / (j + 1) FROM terms WHERE 1.0 - cdf >= 1e-15 AND j < 10000
), draws AS (
  SELECT path, text, CAST(('0x' || substr(md5('42:' || path), 1, 8)) AS UBIGINT) / 4294967296.0 AS u FROM posts
), counts AS (
  SELECT d.path, d.text, (SELECT count(*) FROM terms t WHERE d.u >= t.cdf) AS k FROM draws d
)
SELECT path, text FROM counts, range(k) WHERE k > 0
