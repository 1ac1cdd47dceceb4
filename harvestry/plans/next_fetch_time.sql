WITH e AS (SELECT DISTINCT ON (seq) seq, url, status, event_time,
                  metadata['isSitemap'][1] AS sitemap_flag, metadata['shopId'][1] AS shop_value
           FROM status_updates),
m AS (SELECT *, CASE WHEN status = 'DISCOVERED' THEN 0
                     WHEN shop_value = '4711' AND status = 'FETCHED' THEN 720
                     WHEN sitemap_flag = 'true' THEN 1440
                     WHEN status = 'FETCH_ERROR' THEN 120
                     ELSE -1 END AS minutes
      FROM e)
SELECT seq, url, status, event_time,
       CASE WHEN minutes >= 0 THEN event_time + minutes * INTERVAL 1 MINUTE END AS next_fetch_at
FROM m
