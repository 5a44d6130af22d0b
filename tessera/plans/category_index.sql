-- Dense index of page categories in code-point order.
WITH rows AS (
  SELECT line_no, any_value(line) AS line FROM page_rows GROUP BY line_no
), f AS (
  SELECT line_no, list_transform(string_split(line, chr(9)), lambda p: replace(p, '"', '')) AS parts FROM rows
), checked AS (
  SELECT line_no, parts, parts[4] AS category, parts[27] AS label_text, parts[5:26] AS raw FROM f
  WHERE len(parts) = 27
), valid AS (
  SELECT line_no, category, CAST(label_text AS DOUBLE) AS label,
         list_transform(raw, lambda x: CASE WHEN x = '?' THEN 0.0 ELSE greatest(CAST(x AS DOUBLE), 0.0) END) AS features
  FROM checked
  WHERE regexp_matches(label_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(label_text AS DOUBLE) IN (0.0, 1.0)
    AND len(list_filter(raw, lambda x: x <> '?' AND NOT regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0
)
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS index FROM (SELECT DISTINCT category FROM valid)
