-- Each pool member k times, k the Poisson(0.3) count at the MD5 draw of 42:stage:member.
WITH RECURSIVE terms(j, term, cdf) AS (
  SELECT 0, exp(-0.3), exp(-0.3)
  UNION ALL
  SELECT j + 1, term * 0.3 / (j + 1), cdf + term * 0.3 / (j + 1) FROM terms WHERE 1.0 - cdf >= 1e-15 AND j < 10000
), pieces AS (
  SELECT path, list_filter(string_split(lower(text), ' '), lambda t: t <> '') AS tokens FROM posts
), words AS (
  SELECT DISTINCT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS token FROM posts
), members AS (
  SELECT 'space' AS stage, tokens[i] AS token, path || ':' || (i - 1) AS member
  FROM (SELECT path, tokens, unnest(range(1, len(tokens) + 1)) AS i FROM pieces)
  UNION ALL SELECT 'word', token, token FROM words
  UNION ALL SELECT 'no_digits', token, token FROM words WHERE NOT regexp_matches(token, '[0-9]')
), draws AS (
  SELECT stage, token, CAST(('0x' || substr(md5('42:' || stage || ':' || member), 1, 8)) AS UBIGINT) / 4294967296.0 AS u FROM members
), counts AS (
  SELECT stage, token, (SELECT count(*) FROM terms t WHERE d.u >= t.cdf) AS k FROM draws d
)
SELECT stage, token FROM counts, range(k) WHERE k > 0
