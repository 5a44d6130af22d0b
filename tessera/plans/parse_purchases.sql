-- Typed purchases, one per valid seq.
WITH valid AS (
WITH feed AS (
  SELECT seq, any_value(received_at) AS received_at, any_value(line) AS line
  FROM purchase_feed GROUP BY seq
), fields AS (
  SELECT seq, received_at, string_split(line, ',') AS f FROM feed
), trimmed AS (
  SELECT seq, received_at, len(f) AS nf,
         regexp_replace(f[1], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS u,
         regexp_replace(f[2], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS p,
         regexp_replace(f[3], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS pr
  FROM fields
)
SELECT seq, received_at, u AS "user", p AS product, CAST(pr AS DECIMAL(18,2)) AS price
FROM trimmed
WHERE nf = 3 AND u <> '' AND p <> ''
  AND regexp_full_match(pr, '[+-]?[0-9]+(\.[0-9]{1,2}0*)?')
  AND CAST(pr AS DECIMAL(18,2)) >= 0

)
SELECT seq, received_at, "user", product, price FROM valid
