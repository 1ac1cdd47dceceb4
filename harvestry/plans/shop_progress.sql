SELECT f.shop_id,
       count(*) AS urls,
       count(*) FILTER (WHERE status = 'DISCOVERED') AS discovered,
       count(*) FILTER (WHERE status = 'FETCHED') AS fetched,
       count(*) FILTER (WHERE status = 'FETCH_ERROR') AS fetch_error,
       count(*) FILTER (WHERE status = 'REDIRECTION') AS redirection,
       count(*) FILTER (WHERE status = 'ERROR') AS error,
       f.shop_id IS NOT NULL AND count(*) FILTER (WHERE status = 'DISCOVERED') = 0 AS finished,
       f.shop_id IS NOT NULL AND f.shop_id IN (SELECT shop_id FROM notified) AS notified
FROM frontier f
GROUP BY f.shop_id
