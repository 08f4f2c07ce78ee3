SELECT job_id, job_instance, step_id, s.start_time, s.duration_seconds, name AS job_name, step_name,
       r.start_time::DATE AS run_day, c.job_instance IS NOT NULL AS is_complete,
       s.duration_seconds - avg_duration_seconds AS seconds_over_baseline
FROM step_runs s
JOIN job_runs r USING (job_id, job_instance)
JOIN job_dim USING (job_id)
LEFT JOIN complete_runs c USING (job_id, job_instance)
LEFT JOIN defined_steps USING (job_id, step_id)
LEFT JOIN step_baselines USING (job_id, step_id)
