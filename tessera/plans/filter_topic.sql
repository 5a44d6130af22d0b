-- Posts whose path contains 'misc'.
SELECT path, split_part(path, '/', 2) AS topic, text FROM posts WHERE contains(path, 'misc')
