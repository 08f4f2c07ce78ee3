SELECT r.job_id, r.job_instance, s.* EXCLUDE (job_id)
FROM job_runs r
JOIN successful_steps s ON s.job_id = r.job_id AND s.start_time BETWEEN r.start_time AND r.end_time
