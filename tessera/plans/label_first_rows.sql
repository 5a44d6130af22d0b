-- Label-first numeric lines: the first value and the rest.
WITH t AS (
  SELECT regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS text FROM label_lines
), p AS (
  SELECT list_transform(string_split(regexp_replace(text, ',+$', ''), ','),
                        lambda x: regexp_replace(x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS pieces
  FROM t WHERE text <> ''
)
SELECT CAST(pieces[1] AS DOUBLE) AS label, list_transform(pieces[2:], lambda x: CAST(x AS DOUBLE)) AS features
FROM p WHERE len(list_filter(pieces, lambda x: NOT regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0
