WITH flagged AS (
    SELECT *, (lag(run_status) OVER (PARTITION BY job_id ORDER BY instance_id) IN (0, 3)
               AND first_step_id > start_step_id) IS NOT TRUE AS opens
    FROM run_attempts JOIN defined_jobs USING (job_id)
), chained AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY job_id ORDER BY instance_id) AS chain FROM flagged
)
SELECT min(instance_id) AS first_instance_id, job_id,
       arg_min(start_time, instance_id) AS start_time,
       arg_max(end_time, instance_id) AS end_time, count(*) AS attempts,
       sum(date_diff('second', start_time, end_time))::BIGINT AS worked_seconds,
       arg_max(run_status, instance_id) AS final_status
FROM chained
GROUP BY job_id, chain
HAVING attempts > 1
