SELECT job_id,
       (row_number() OVER (PARTITION BY job_id ORDER BY avg_duration_seconds DESC, step_id))::INT
           AS place,
       step_id, step_name, avg_duration_seconds,
       avg_duration_seconds / nullif(sum(avg_duration_seconds) OVER (PARTITION BY job_id), 0)
           AS share
FROM step_baselines LEFT JOIN defined_steps USING (job_id, step_id)
QUALIFY place <= 3
