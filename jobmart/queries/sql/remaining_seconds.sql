SELECT job_id, sum(avg_duration_seconds)::BIGINT AS job_step_average_duration
FROM running_jobs JOIN step_baselines USING (job_id)
WHERE step_id > coalesce(last_executed_step_id, 0)
GROUP BY ALL
