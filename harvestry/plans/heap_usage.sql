WITH r AS (
  SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS bucket_start, name, src_worker_host, value
  FROM metrics
  WHERE src_component_id = '__system' AND starts_with(name, 'memory/heap') AND value IS NOT NULL),
names AS (
  SELECT bucket_start, name,
         row_number() OVER (PARTITION BY bucket_start ORDER BY avg(value) DESC, name) AS name_rank
  FROM r GROUP BY bucket_start, name),
hosts AS (
  SELECT bucket_start, name, src_worker_host, avg(value) AS value,
         row_number() OVER (PARTITION BY bucket_start, name ORDER BY avg(value) DESC, src_worker_host) AS host_rank
  FROM r GROUP BY bucket_start, name, src_worker_host)
SELECT h.bucket_start, h.name, h.src_worker_host, h.value, n.name_rank, h.host_rank
FROM hosts h JOIN names n USING (bucket_start, name)
WHERE n.name_rank <= 10 AND h.host_rank <= 5
