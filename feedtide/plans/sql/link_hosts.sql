-- The content is cut at every "://". A piece that follows "http" or "https" starts with a host.
WITH pieces AS (SELECT post_id, username, created_at, string_split(content, '://') AS piece FROM posts),
links AS (
    SELECT DISTINCT post_id, username, created_at,
           rtrim(lower(regexp_extract(piece[n + 1], '^[A-Za-z0-9.-]*')), '.') AS host
    FROM (SELECT *, unnest(range(1, len(piece))) AS n FROM pieces)
    WHERE regexp_matches(piece[n], '[Hh][Tt][Tt][Pp][Ss]?$')
)
SELECT host, count(*) AS posts, count(DISTINCT username) AS users,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM links
WHERE host <> ''
GROUP BY host
