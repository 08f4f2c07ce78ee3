WITH beginnings AS (
    SELECT r.job_id, if(last_executed_step_id IS NULL, start_step_id, after_success) AS step_id
    FROM running_jobs r
    LEFT JOIN defined_jobs j ON j.job_id = r.job_id
    LEFT JOIN defined_steps s ON s.job_id = r.job_id AND s.step_id = last_executed_step_id
), path AS (
    SELECT * FROM beginnings SEMI JOIN defined_steps USING (job_id, step_id)
    UNION
    SELECT p.job_id, p.step_id
    FROM beginnings b JOIN step_paths p ON p.job_id = b.job_id AND p.origin = b.step_id AND p.clean
)
SELECT job_id, count(step_id)::INT AS steps_left,
       (count(step_id) - count(avg_duration_seconds))::INT AS steps_without_baseline,
       sum(avg_duration_seconds)::BIGINT AS remaining_seconds
FROM running_jobs LEFT JOIN path USING (job_id) LEFT JOIN step_baselines USING (job_id, step_id)
GROUP BY job_id
