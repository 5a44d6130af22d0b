-- Missing readings and area under the ROC curve of every sensor reading alone.
WITH parts AS (
  SELECT CASE WHEN string_split(line, ',')[1] = 'neg' THEN 0 ELSE 1 END AS label, string_split(line, ',')[2:] AS fields
  FROM failure_rows
), texts AS (
  SELECT label, unnest(fields) AS field, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS feature FROM parts
), readings AS (
  SELECT label, feature, regexp_matches(field, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS readable,
         CASE WHEN readable THEN CAST(field AS DOUBLE) ELSE 0.0 END AS value
  FROM texts
), ranked AS (  -- the mean rank of equal values makes ties count half
  SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS mean_rank
  FROM readings
), sums AS (
  SELECT feature, count(*) FILTER (NOT readable) AS missing, sum(label) AS p, count(*) - sum(label) AS n,
         coalesce(sum(mean_rank) FILTER (label = 1), 0) AS ranks
  FROM ranked GROUP BY feature
)
SELECT feature, missing,
       CASE WHEN p > 0 AND n > 0 THEN CAST((ranks - p * (p + 1) / 2.0) / (p * n) AS DOUBLE) END AS auc
FROM sums
