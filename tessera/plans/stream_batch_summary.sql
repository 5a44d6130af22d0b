-- Per 10-second batch of received_at: purchases, buyers, revenue and best seller.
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

),
feed AS (SELECT DISTINCT make_timestamp(CAST(epoch_us(received_at) - epoch_us(received_at) % 10000000 AS BIGINT)) AS batch_start FROM purchase_feed),
vb AS (SELECT make_timestamp(CAST(epoch_us(received_at) - epoch_us(received_at) % 10000000 AS BIGINT)) AS batch_start, "user", product, price FROM valid),
tot AS (SELECT batch_start, count(*) AS purchases, count(DISTINCT "user") AS users, sum(price) AS revenue FROM vb GROUP BY 1),
pop AS (SELECT batch_start, product, count(*) AS n FROM vb GROUP BY 1, 2),
top AS (SELECT batch_start, arg_min(product, struct_pack(a := -n, b := product)) AS top_product, max(n) AS top_n FROM pop GROUP BY 1)
SELECT f.batch_start, CAST(coalesce(t.purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(t.users, 0) AS BIGINT) AS users,
       CAST(coalesce(t.revenue, 0) AS DECIMAL(18,2)) AS revenue, p.top_product, CAST(coalesce(p.top_n, 0) AS BIGINT) AS top_n
FROM feed f LEFT JOIN tot t ON f.batch_start = t.batch_start LEFT JOIN top p ON f.batch_start = p.batch_start
