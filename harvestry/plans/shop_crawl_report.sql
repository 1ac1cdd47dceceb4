WITH fetched AS (
    SELECT f.shop_id, l.*
    FROM frontier f JOIN fetch_log l ON l.url = f.url
    WHERE f.shop_id IS NOT NULL
), stats AS (
    SELECT shop_id,
           count(*) AS fetches,
           count(*) FILTER (WHERE http_status IS NULL OR http_status >= 400) AS failed,
           count(DISTINCT url) FILTER (WHERE http_status BETWEEN 200 AND 299) AS pages,
           coalesce(sum(bytes), 0) AS bytes,
           min(ts) AS first_fetch_at,
           max(ts) AS last_fetch_at,
           median(response_ms) AS median_response_ms
    FROM fetched
    GROUP BY shop_id
)
SELECT p.shop_id,
       coalesce(fetches, 0) AS fetches,
       coalesce(failed, 0) AS failed,
       coalesce(pages, 0) AS pages,
       coalesce(bytes, 0)::BIGINT AS bytes,
       first_fetch_at, last_fetch_at, median_response_ms, pending
FROM (SELECT shop_id, count(*) FILTER (WHERE status = 'DISCOVERED') AS pending
      FROM frontier WHERE shop_id IS NOT NULL GROUP BY shop_id) p
LEFT JOIN stats USING (shop_id)
