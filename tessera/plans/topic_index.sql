-- Dense index of the training topics in code-point order.
SELECT topic, CAST(row_number() OVER (ORDER BY topic) - 1 AS INTEGER) AS index FROM (SELECT DISTINCT split_part(path, '/', 2) AS topic FROM posts WHERE split_part(path, '/', 1) = 'board-train')
