SELECT name, src_component_id, src_task_id, src_worker_host, src_worker_port, "timestamp", value,
       CAST(make_timestamp((epoch_us("timestamp") // 86400000000) * 86400000000) AS DATE) AS day
FROM metrics
WHERE (regexp_matches(name, '^fetcher_') OR regexp_matches(name, '^memory/') OR regexp_matches(name, '^__receive'))
  AND NOT regexp_matches(name, 'perSec$')
