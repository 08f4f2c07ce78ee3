SELECT d.*,
       (SELECT count(*) FROM job_runs WHERE job_id = d.job_id) AS run_count,
       (SELECT count(*) FROM step_runs WHERE job_id = d.job_id) AS step_run_count,
       (SELECT count(*) FROM complete_runs WHERE job_id = d.job_id) AS complete_run_count,
       (SELECT sum(avg_duration_seconds)::BIGINT FROM step_baselines WHERE job_id = d.job_id)
           AS step_seconds,
       b.average_duration_seconds
FROM job_dim d LEFT JOIN job_baselines b USING (job_id)
