WITH fetches AS (
  SELECT ts, lower(regexp_replace(regexp_replace(regexp_extract(url, '//([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host
  FROM fetch_log),
gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) >= INTERVAL 2 HOUR AS starts FROM fetches WHERE host <> ''),
runs AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY host ORDER BY ts) AS run FROM gaps)
SELECT host, min(ts) AS active_since, max(ts) AS last_fetch_at, count(*) AS fetches, max(ts) + INTERVAL 2 HOUR AS idle_at
FROM runs GROUP BY host, run
HAVING max(ts) + INTERVAL 2 HOUR <= (SELECT max(ts) FROM fetch_log) - INTERVAL 5 MINUTE
