-- Posts per topic (the parent folder of the path).
SELECT split_part(path, '/', 2) AS topic, count(*) AS n FROM posts GROUP BY 1
