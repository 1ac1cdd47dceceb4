WITH ev AS (SELECT DISTINCT ON (seq) * FROM status_updates),
kept AS (
  SELECT e.*, f.url IS NOT NULL AS known
  FROM ev e LEFT JOIN frontier f USING (url)
  WHERE f.updated_at IS NULL OR e.event_time > f.updated_at),
fetches AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY event_time, seq) AS pos
  FROM kept WHERE status <> 'DISCOVERED'),
marks AS (
  SELECT url, max(pos) AS last_pos, max(pos) FILTER (WHERE status <> 'FETCH_ERROR') AS reset_pos
  FROM fetches GROUP BY url),
tails AS (
  SELECT x.url, count(*) FILTER (WHERE x.status = 'FETCH_ERROR' AND (m.reset_pos IS NULL OR x.pos > m.reset_pos)) AS tail
  FROM fetches x JOIN marks m USING (url) GROUP BY x.url),
touched AS (
  SELECT x.url, x.status AS last_status, x.event_time, x.shop_id AS e_shop, x.depth AS e_depth,
         CASE WHEN m.reset_pos IS NOT NULL THEN t.tail ELSE coalesce(f.error_count, 0) + t.tail END AS errors,
         f.url IS NOT NULL AS known, f.shop_id AS f_shop, f.depth AS f_depth
  FROM fetches x JOIN marks m ON x.url = m.url AND x.pos = m.last_pos
  JOIN tails t ON t.url = x.url
  LEFT JOIN frontier f ON f.url = x.url),
updated AS (
  SELECT url, lower(regexp_replace(regexp_replace(regexp_extract(url, '//([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host,
         CASE WHEN known THEN f_shop ELSE e_shop END AS shop_id,
         CASE WHEN last_status = 'FETCH_ERROR' AND errors >= 3 THEN 'ERROR' ELSE last_status END AS status,
         CASE WHEN last_status = 'FETCH_ERROR' AND errors < 3 THEN event_time + INTERVAL 120 MINUTE END AS next_fetch_at,
         CASE WHEN known THEN f_depth ELSE e_depth END AS depth,
         errors AS error_count, event_time AS updated_at
  FROM touched),
discovered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY event_time, depth NULLS LAST, seq) AS rn
    FROM kept WHERE status = 'DISCOVERED' AND NOT known AND url NOT IN (SELECT url FROM fetches))
  WHERE rn = 1)
SELECT * FROM updated
UNION ALL
SELECT url, host, shop_id, status, next_fetch_at, depth, error_count, updated_at
FROM frontier WHERE url NOT IN (SELECT url FROM updated)
UNION ALL
SELECT url, lower(regexp_replace(regexp_replace(regexp_extract(url, '//([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')), shop_id, 'DISCOVERED', event_time, depth, 0, event_time FROM discovered
