WITH placed AS (
    SELECT host, url, status, regexp_extract(url, '//[^/?#]*/([^/?#]*)', 1) AS section FROM frontier
), counted AS (
    SELECT host, section, count(*) AS urls, count(*) FILTER (WHERE status = 'DISCOVERED') AS pending
    FROM placed GROUP BY ALL
), fetched AS (
    SELECT host, section, count(*) AS fetches, coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM placed JOIN fetch_log USING (url) GROUP BY ALL
)
SELECT c.host, c.section, urls, pending,
       coalesce(fetches, 0) AS fetches,
       coalesce(bytes, 0) AS bytes,
       coalesce(bytes, 0) / nullif(sum(coalesce(bytes, 0)) OVER (PARTITION BY c.host), 0) AS byte_share
FROM counted c
LEFT JOIN fetched f ON f.host = c.host AND f.section = c.section
