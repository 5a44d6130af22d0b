-- Per hour: feed rows delivered, and what its distinct seqs became.
WITH feed AS (
  SELECT seq, any_value(received_at) AS received_at, any_value(line) AS line, count(*) AS delivered
  FROM purchase_feed GROUP BY seq
), fields AS (
  SELECT *, string_split(line, ',') AS f FROM feed
), trimmed AS (
  SELECT received_at, delivered, len(f) AS nf,
         regexp_replace(f[1], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS u,
         regexp_replace(f[2], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS p,
         regexp_replace(f[3], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS pr
  FROM fields
), priced AS (
  SELECT received_at, delivered,
         CASE WHEN nf = 3 AND u <> '' AND p <> '' AND regexp_full_match(pr, '[+-]?[0-9]+(\.[0-9]{1,2}0*)?')
              THEN TRY_CAST(pr AS DECIMAL(18,2)) END AS price
  FROM trimmed
)
SELECT date_trunc('hour', received_at) AS hour, sum(delivered)::BIGINT AS delivered,
       count(*) FILTER (price >= 0) AS purchases, count(*) FILTER (price IS NULL OR price < 0) AS quarantined,
       coalesce(sum(price) FILTER (price >= 0), 0)::DECIMAL(18,2) AS revenue
FROM priced GROUP BY 1
