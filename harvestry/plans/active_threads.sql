WITH per_task AS (
  SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS bucket_start, src_task_id,
         avg(value) AS value
  FROM metrics WHERE name = 'activethreads' AND value IS NOT NULL
  GROUP BY 1, 2)
SELECT bucket_start, src_task_id, value, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY value DESC, src_task_id) AS rank FROM per_task)
WHERE rank <= 5
