-- Page features scaled to zero mean and unit sample standard deviation.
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
), st AS (SELECT avg(features[1]) AS m0, stddev_samp(features[1]) AS s0, avg(features[2]) AS m1, stddev_samp(features[2]) AS s1, avg(features[3]) AS m2, stddev_samp(features[3]) AS s2, avg(features[4]) AS m3, stddev_samp(features[4]) AS s3, avg(features[5]) AS m4, stddev_samp(features[5]) AS s4, avg(features[6]) AS m5, stddev_samp(features[6]) AS s5, avg(features[7]) AS m6, stddev_samp(features[7]) AS s6, avg(features[8]) AS m7, stddev_samp(features[8]) AS s7, avg(features[9]) AS m8, stddev_samp(features[9]) AS s8, avg(features[10]) AS m9, stddev_samp(features[10]) AS s9, avg(features[11]) AS m10, stddev_samp(features[11]) AS s10, avg(features[12]) AS m11, stddev_samp(features[12]) AS s11, avg(features[13]) AS m12, stddev_samp(features[13]) AS s12, avg(features[14]) AS m13, stddev_samp(features[14]) AS s13, avg(features[15]) AS m14, stddev_samp(features[15]) AS s14, avg(features[16]) AS m15, stddev_samp(features[16]) AS s15, avg(features[17]) AS m16, stddev_samp(features[17]) AS s16, avg(features[18]) AS m17, stddev_samp(features[18]) AS s17, avg(features[19]) AS m18, stddev_samp(features[19]) AS s18, avg(features[20]) AS m19, stddev_samp(features[20]) AS s19, avg(features[21]) AS m20, stddev_samp(features[21]) AS s20, avg(features[22]) AS m21, stddev_samp(features[22]) AS s21 FROM valid)
SELECT line_no, label, [CASE WHEN s0 IS NULL OR s0 = 0 THEN 0.0 ELSE (features[1] - m0) / s0 END, CASE WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE (features[2] - m1) / s1 END, CASE WHEN s2 IS NULL OR s2 = 0 THEN 0.0 ELSE (features[3] - m2) / s2 END, CASE WHEN s3 IS NULL OR s3 = 0 THEN 0.0 ELSE (features[4] - m3) / s3 END, CASE WHEN s4 IS NULL OR s4 = 0 THEN 0.0 ELSE (features[5] - m4) / s4 END, CASE WHEN s5 IS NULL OR s5 = 0 THEN 0.0 ELSE (features[6] - m5) / s5 END, CASE WHEN s6 IS NULL OR s6 = 0 THEN 0.0 ELSE (features[7] - m6) / s6 END, CASE WHEN s7 IS NULL OR s7 = 0 THEN 0.0 ELSE (features[8] - m7) / s7 END, CASE WHEN s8 IS NULL OR s8 = 0 THEN 0.0 ELSE (features[9] - m8) / s8 END, CASE WHEN s9 IS NULL OR s9 = 0 THEN 0.0 ELSE (features[10] - m9) / s9 END, CASE WHEN s10 IS NULL OR s10 = 0 THEN 0.0 ELSE (features[11] - m10) / s10 END, CASE WHEN s11 IS NULL OR s11 = 0 THEN 0.0 ELSE (features[12] - m11) / s11 END, CASE WHEN s12 IS NULL OR s12 = 0 THEN 0.0 ELSE (features[13] - m12) / s12 END, CASE WHEN s13 IS NULL OR s13 = 0 THEN 0.0 ELSE (features[14] - m13) / s13 END, CASE WHEN s14 IS NULL OR s14 = 0 THEN 0.0 ELSE (features[15] - m14) / s14 END, CASE WHEN s15 IS NULL OR s15 = 0 THEN 0.0 ELSE (features[16] - m15) / s15 END, CASE WHEN s16 IS NULL OR s16 = 0 THEN 0.0 ELSE (features[17] - m16) / s16 END, CASE WHEN s17 IS NULL OR s17 = 0 THEN 0.0 ELSE (features[18] - m17) / s17 END, CASE WHEN s18 IS NULL OR s18 = 0 THEN 0.0 ELSE (features[19] - m18) / s18 END, CASE WHEN s19 IS NULL OR s19 = 0 THEN 0.0 ELSE (features[20] - m19) / s19 END, CASE WHEN s20 IS NULL OR s20 = 0 THEN 0.0 ELSE (features[21] - m20) / s20 END, CASE WHEN s21 IS NULL OR s21 = 0 THEN 0.0 ELSE (features[22] - m21) / s21 END] AS features FROM valid, st
