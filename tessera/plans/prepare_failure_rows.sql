-- Binary label and numeric readings of every truck sensor line.
SELECT CASE WHEN string_split(line, ',')[1] = 'neg' THEN CAST(0.0 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END AS label,
       list_transform(string_split(line, ',')[2:], lambda x: CASE WHEN lower(x) = 'na' THEN 0.0
                       WHEN regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(x AS DOUBLE) ELSE 0.0 END) AS features
FROM failure_rows
