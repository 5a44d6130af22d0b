-- Mean, min, max, non-zeros and sample variance of each page feature.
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
), st AS (SELECT
  (SELECT struct_pack(m := avg(features[1]), lo := min(features[1]), hi := max(features[1]), nz := count(*) FILTER (WHERE features[1] <> 0), v := var_samp(features[1])) FROM valid) AS s0,
  (SELECT struct_pack(m := avg(features[2]), lo := min(features[2]), hi := max(features[2]), nz := count(*) FILTER (WHERE features[2] <> 0), v := var_samp(features[2])) FROM valid) AS s1,
  (SELECT struct_pack(m := avg(features[3]), lo := min(features[3]), hi := max(features[3]), nz := count(*) FILTER (WHERE features[3] <> 0), v := var_samp(features[3])) FROM valid) AS s2,
  (SELECT struct_pack(m := avg(features[4]), lo := min(features[4]), hi := max(features[4]), nz := count(*) FILTER (WHERE features[4] <> 0), v := var_samp(features[4])) FROM valid) AS s3,
  (SELECT struct_pack(m := avg(features[5]), lo := min(features[5]), hi := max(features[5]), nz := count(*) FILTER (WHERE features[5] <> 0), v := var_samp(features[5])) FROM valid) AS s4,
  (SELECT struct_pack(m := avg(features[6]), lo := min(features[6]), hi := max(features[6]), nz := count(*) FILTER (WHERE features[6] <> 0), v := var_samp(features[6])) FROM valid) AS s5,
  (SELECT struct_pack(m := avg(features[7]), lo := min(features[7]), hi := max(features[7]), nz := count(*) FILTER (WHERE features[7] <> 0), v := var_samp(features[7])) FROM valid) AS s6,
  (SELECT struct_pack(m := avg(features[8]), lo := min(features[8]), hi := max(features[8]), nz := count(*) FILTER (WHERE features[8] <> 0), v := var_samp(features[8])) FROM valid) AS s7,
  (SELECT struct_pack(m := avg(features[9]), lo := min(features[9]), hi := max(features[9]), nz := count(*) FILTER (WHERE features[9] <> 0), v := var_samp(features[9])) FROM valid) AS s8,
  (SELECT struct_pack(m := avg(features[10]), lo := min(features[10]), hi := max(features[10]), nz := count(*) FILTER (WHERE features[10] <> 0), v := var_samp(features[10])) FROM valid) AS s9,
  (SELECT struct_pack(m := avg(features[11]), lo := min(features[11]), hi := max(features[11]), nz := count(*) FILTER (WHERE features[11] <> 0), v := var_samp(features[11])) FROM valid) AS s10,
  (SELECT struct_pack(m := avg(features[12]), lo := min(features[12]), hi := max(features[12]), nz := count(*) FILTER (WHERE features[12] <> 0), v := var_samp(features[12])) FROM valid) AS s11,
  (SELECT struct_pack(m := avg(features[13]), lo := min(features[13]), hi := max(features[13]), nz := count(*) FILTER (WHERE features[13] <> 0), v := var_samp(features[13])) FROM valid) AS s12,
  (SELECT struct_pack(m := avg(features[14]), lo := min(features[14]), hi := max(features[14]), nz := count(*) FILTER (WHERE features[14] <> 0), v := var_samp(features[14])) FROM valid) AS s13,
  (SELECT struct_pack(m := avg(features[15]), lo := min(features[15]), hi := max(features[15]), nz := count(*) FILTER (WHERE features[15] <> 0), v := var_samp(features[15])) FROM valid) AS s14,
  (SELECT struct_pack(m := avg(features[16]), lo := min(features[16]), hi := max(features[16]), nz := count(*) FILTER (WHERE features[16] <> 0), v := var_samp(features[16])) FROM valid) AS s15,
  (SELECT struct_pack(m := avg(features[17]), lo := min(features[17]), hi := max(features[17]), nz := count(*) FILTER (WHERE features[17] <> 0), v := var_samp(features[17])) FROM valid) AS s16,
  (SELECT struct_pack(m := avg(features[18]), lo := min(features[18]), hi := max(features[18]), nz := count(*) FILTER (WHERE features[18] <> 0), v := var_samp(features[18])) FROM valid) AS s17,
  (SELECT struct_pack(m := avg(features[19]), lo := min(features[19]), hi := max(features[19]), nz := count(*) FILTER (WHERE features[19] <> 0), v := var_samp(features[19])) FROM valid) AS s18,
  (SELECT struct_pack(m := avg(features[20]), lo := min(features[20]), hi := max(features[20]), nz := count(*) FILTER (WHERE features[20] <> 0), v := var_samp(features[20])) FROM valid) AS s19,
  (SELECT struct_pack(m := avg(features[21]), lo := min(features[21]), hi := max(features[21]), nz := count(*) FILTER (WHERE features[21] <> 0), v := var_samp(features[21])) FROM valid) AS s20,
  (SELECT struct_pack(m := avg(features[22]), lo := min(features[22]), hi := max(features[22]), nz := count(*) FILTER (WHERE features[22] <> 0), v := var_samp(features[22])) FROM valid) AS s21)
SELECT 0 AS feature, s0.m AS mean, s0.lo AS min, s0.hi AS max, CAST(s0.nz AS BIGINT) AS nonzeros, s0.v AS variance FROM st
UNION ALL SELECT 1 AS feature, s1.m AS mean, s1.lo AS min, s1.hi AS max, CAST(s1.nz AS BIGINT) AS nonzeros, s1.v AS variance FROM st
UNION ALL SELECT 2 AS feature, s2.m AS mean, s2.lo AS min, s2.hi AS max, CAST(s2.nz AS BIGINT) AS nonzeros, s2.v AS variance FROM st
UNION ALL SELECT 3 AS feature, s3.m AS mean, s3.lo AS min, s3.hi AS max, CAST(s3.nz AS BIGINT) AS nonzeros, s3.v AS variance FROM st
UNION ALL SELECT 4 AS feature, s4.m AS mean, s4.lo AS min, s4.hi AS max, CAST(s4.nz AS BIGINT) AS nonzeros, s4.v AS variance FROM st
UNION ALL SELECT 5 AS feature, s5.m AS mean, s5.lo AS min, s5.hi AS max, CAST(s5.nz AS BIGINT) AS nonzeros, s5.v AS variance FROM st
UNION ALL SELECT 6 AS feature, s6.m AS mean, s6.lo AS min, s6.hi AS max, CAST(s6.nz AS BIGINT) AS nonzeros, s6.v AS variance FROM st
UNION ALL SELECT 7 AS feature, s7.m AS mean, s7.lo AS min, s7.hi AS max, CAST(s7.nz AS BIGINT) AS nonzeros, s7.v AS variance FROM st
UNION ALL SELECT 8 AS feature, s8.m AS mean, s8.lo AS min, s8.hi AS max, CAST(s8.nz AS BIGINT) AS nonzeros, s8.v AS variance FROM st
UNION ALL SELECT 9 AS feature, s9.m AS mean, s9.lo AS min, s9.hi AS max, CAST(s9.nz AS BIGINT) AS nonzeros, s9.v AS variance FROM st
UNION ALL SELECT 10 AS feature, s10.m AS mean, s10.lo AS min, s10.hi AS max, CAST(s10.nz AS BIGINT) AS nonzeros, s10.v AS variance FROM st
UNION ALL SELECT 11 AS feature, s11.m AS mean, s11.lo AS min, s11.hi AS max, CAST(s11.nz AS BIGINT) AS nonzeros, s11.v AS variance FROM st
UNION ALL SELECT 12 AS feature, s12.m AS mean, s12.lo AS min, s12.hi AS max, CAST(s12.nz AS BIGINT) AS nonzeros, s12.v AS variance FROM st
UNION ALL SELECT 13 AS feature, s13.m AS mean, s13.lo AS min, s13.hi AS max, CAST(s13.nz AS BIGINT) AS nonzeros, s13.v AS variance FROM st
UNION ALL SELECT 14 AS feature, s14.m AS mean, s14.lo AS min, s14.hi AS max, CAST(s14.nz AS BIGINT) AS nonzeros, s14.v AS variance FROM st
UNION ALL SELECT 15 AS feature, s15.m AS mean, s15.lo AS min, s15.hi AS max, CAST(s15.nz AS BIGINT) AS nonzeros, s15.v AS variance FROM st
UNION ALL SELECT 16 AS feature, s16.m AS mean, s16.lo AS min, s16.hi AS max, CAST(s16.nz AS BIGINT) AS nonzeros, s16.v AS variance FROM st
UNION ALL SELECT 17 AS feature, s17.m AS mean, s17.lo AS min, s17.hi AS max, CAST(s17.nz AS BIGINT) AS nonzeros, s17.v AS variance FROM st
UNION ALL SELECT 18 AS feature, s18.m AS mean, s18.lo AS min, s18.hi AS max, CAST(s18.nz AS BIGINT) AS nonzeros, s18.v AS variance FROM st
UNION ALL SELECT 19 AS feature, s19.m AS mean, s19.lo AS min, s19.hi AS max, CAST(s19.nz AS BIGINT) AS nonzeros, s19.v AS variance FROM st
UNION ALL SELECT 20 AS feature, s20.m AS mean, s20.lo AS min, s20.hi AS max, CAST(s20.nz AS BIGINT) AS nonzeros, s20.v AS variance FROM st
UNION ALL SELECT 21 AS feature, s21.m AS mean, s21.lo AS min, s21.hi AS max, CAST(s21.nz AS BIGINT) AS nonzeros, s21.v AS variance FROM st
