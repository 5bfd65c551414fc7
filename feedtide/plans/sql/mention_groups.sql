WITH RECURSIVE links AS (
    SELECT source, target FROM post_mentions INTERSECT SELECT target, source FROM post_mentions
),
reached(username, origin) AS (
    SELECT source, source FROM links GROUP BY source HAVING source < min(target)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = username AND origin < target
),
named AS (SELECT username, min(origin) AS group_name FROM reached GROUP BY username)
SELECT username, (SELECT count(*) FROM links WHERE source = username) AS partners, group_name,
       count(*) OVER (PARTITION BY group_name) AS group_size
FROM named
