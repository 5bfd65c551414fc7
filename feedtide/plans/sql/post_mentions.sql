SELECT DISTINCT post_id, username AS source, target
FROM (SELECT *, unnest(regexp_extract_all(content, '@(\w+)', 1)) AS target FROM posts)
WHERE username <> target
