SELECT s.instance_id, e.child_job_id, s.job_id, s.step_id, c.instance_id AS child_instance_id,
       c.run_status AS child_status,
       date_diff('second', s.start_time, c.start_time)::INT AS delay_seconds
FROM decode_history s
JOIN job_launch_edges e USING (job_id, step_id)
LEFT JOIN (FROM decode_history WHERE step_id = 0) c
       ON c.job_id = e.child_job_id
      AND c.start_time BETWEEN s.start_time AND s.start_time + to_seconds(60)
WHERE s.step_id > 0 AND s.run_status = 1 AND e.child_job_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.instance_id, e.child_job_id ORDER BY c.start_time, c.instance_id) = 1
