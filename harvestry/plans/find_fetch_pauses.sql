WITH ordered AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (ORDER BY ts)) AS gap FROM fetch_log),
bursts AS (
  SELECT *, count(*) FILTER (WHERE gap >= 300000000) OVER (ORDER BY ts) AS burst FROM ordered)
SELECT min(ts) AS started_at, max(ts) AS ended_at, count(*) AS fetches, count(DISTINCT task_id) AS tasks,
       count(*) FILTER (WHERE http_status IS NULL OR http_status >= 400) AS failed,
       max(gap) FILTER (WHERE gap >= 300000000) / 1e6 AS pause_s
FROM bursts GROUP BY burst
