-- Keyed vectors minus their column means.
WITH lines AS (SELECT DISTINCT line FROM vector_lines
), p AS (
  SELECT line, split_part(line, ',', 1) AS key, position(',' IN line) AS c FROM lines
), q AS (
  SELECT line, key, list_filter(string_split(substr(line, c + 1), '|'), lambda x: x <> '') AS pieces FROM p
  WHERE c > 0 AND key <> ''
), ok AS (
  SELECT line, key, list_transform(pieces, lambda x: CAST(x AS DOUBLE)) AS features, len(pieces) AS width FROM q
  WHERE len(pieces) > 0 AND len(list_filter(pieces, lambda x: NOT regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0
), common AS (
  SELECT width FROM ok GROUP BY width ORDER BY count(*) DESC, width DESC LIMIT 1
), per_key AS (SELECT key, count(DISTINCT features) AS nv FROM ok GROUP BY key
), kept AS (
  SELECT DISTINCT o.key, o.features FROM ok o JOIN per_key k ON o.key = k.key
  WHERE o.width = (SELECT width FROM common) AND k.nv = 1
), rows AS (
  SELECT key, CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS id, features
  FROM (SELECT key, features, CAST(CAST(('0x' || substr(md5(key), 1, 16)) AS UBIGINT) AS HUGEINT) AS u FROM kept)
)
, pos AS (
  SELECT key, id, i, features[i] AS v FROM rows, range(1, (SELECT width FROM common) + 1) t(i)
), means AS (SELECT i, avg(v) AS m FROM pos GROUP BY i)
SELECT p.key, p.id, list(p.v - m.m ORDER BY p.i) AS features
FROM pos p JOIN means m ON p.i = m.i GROUP BY p.key, p.id
