SELECT r.instance_id, r.job_id, r.start_time, r.end_time, count(s.step_id) AS step_rows,
       count(DISTINCT s.step_id)::INT AS step_execution_count,
       coalesce(sum(s.duration_seconds), 0)::BIGINT AS step_seconds,
       count(DISTINCT s.step_id) = min(step_count) AS is_complete
FROM successful_outcomes r
JOIN job_dim USING (job_id)
LEFT JOIN successful_steps s
       ON s.job_id = r.job_id AND s.start_time BETWEEN r.start_time AND r.end_time
GROUP BY ALL
