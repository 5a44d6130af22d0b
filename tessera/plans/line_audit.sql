-- Lines of all posts, lines equal to 'one' or 'two', and their sum.
WITH lines AS (
  SELECT CASE WHEN text = '' THEN []::VARCHAR[]
              WHEN suffix(text, chr(10)) THEN string_split(text, chr(10))[1:-2]
              ELSE string_split(text, chr(10)) END AS ls FROM posts
), agg AS (
  SELECT coalesce(sum(len(ls)), 0) AS lines,
         coalesce(sum(len(list_filter(ls, lambda x: x IN ('one', 'two')))), 0) AS matches FROM lines
)
SELECT CAST(lines AS BIGINT) AS lines, CAST(matches AS BIGINT) AS matches, CAST(lines + matches AS BIGINT) AS total FROM agg
