SELECT r.job_id, r.job_instance, count(*) AS executed_steps,
       sum(s.duration_seconds)::BIGINT AS duration_seconds
FROM job_runs r
JOIN step_runs s ON s.job_id = r.job_id AND s.start_time BETWEEN r.start_time AND r.end_time
GROUP BY ALL
