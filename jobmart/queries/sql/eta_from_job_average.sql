SELECT job_id, start_execution_date, average_duration_seconds,
       date_trunc('minute', start_execution_date + to_seconds(average_duration_seconds + 30))
           AS EstimatedCompletion
FROM running_jobs LEFT JOIN job_baselines USING (job_id)
