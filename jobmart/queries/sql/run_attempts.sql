SELECT o.instance_id, o.job_id, o.start_time, o.end_time, o.run_status,
       count(s.instance_id) AS step_rows, count(*) FILTER (s.run_status = 2) AS retry_rows,
       arg_min(s.step_id, s.instance_id) AS first_step_id,
       arg_max(s.step_id, s.instance_id) FILTER (s.run_status = 0) AS failed_step_id
FROM decode_history o LEFT JOIN owned_steps s ON s.run_id = o.instance_id
WHERE o.step_id = 0
GROUP BY ALL
