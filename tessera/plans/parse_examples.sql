-- Valid labelled examples of the example feed.
WITH feed AS (
  SELECT seq, any_value(received_at) AS received_at, any_value(line) AS line FROM example_feed GROUP BY seq
), p AS (
  SELECT seq, received_at, string_split(line, chr(9)) AS parts FROM feed
), q AS (
  SELECT seq, received_at, parts[1] AS label_text, string_split(parts[2], ',') AS pieces FROM p WHERE len(parts) = 2
)
SELECT seq, received_at, CAST(label_text AS DOUBLE) AS label, list_transform(pieces, lambda x: CAST(x AS DOUBLE)) AS features
FROM q
WHERE regexp_matches(label_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(CAST(label_text AS DOUBLE)) AND len(pieces) = 100
  AND len(list_filter(pieces, lambda x: NOT regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR NOT isfinite(CAST(x AS DOUBLE)))) = 0
