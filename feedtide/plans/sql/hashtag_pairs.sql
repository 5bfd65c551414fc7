WITH counted AS (SELECT post_id, tag, count(*) OVER (PARTITION BY tag) AS posts FROM post_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.posts AS posts_a, b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT post_id) FROM post_tags) / (a.posts * b.posts) AS lift
FROM counted AS a
JOIN counted AS b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.posts, b.posts
HAVING together >= 3
