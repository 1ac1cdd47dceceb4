WITH r AS (SELECT src_task_id, src_component_id, value FROM metrics
           WHERE name = '__receive.population' AND value IS NOT NULL),
tasks AS (SELECT src_task_id, row_number() OVER (ORDER BY avg(value) DESC, src_task_id) AS task_rank
          FROM r GROUP BY src_task_id),
comps AS (SELECT src_task_id, src_component_id, avg(value) AS value,
                 row_number() OVER (PARTITION BY src_task_id ORDER BY avg(value) DESC, src_component_id) AS component_rank
          FROM r GROUP BY src_task_id, src_component_id)
SELECT c.src_task_id, c.src_component_id, c.value, t.task_rank, c.component_rank
FROM comps c JOIN tasks t USING (src_task_id)
WHERE t.task_rank <= 10 AND c.component_rank <= 5
