SELECT job_id, step_id,
       if(step_id = start_step_id, 0, min(hops) FILTER (origin = start_step_id)) AS min_hops,
       step_id = start_step_id OR count(*) FILTER (clean AND origin = start_step_id) > 0
           AS on_success_path,
       count(*) FILTER (origin = step_id) > 0 AS in_loop
FROM defined_steps JOIN defined_jobs USING (job_id) LEFT JOIN step_paths USING (job_id, step_id)
GROUP BY job_id, step_id, start_step_id
