SELECT j.job_id, count(duration_seconds) AS comparable_runs,
       avg((date_trunc('second', start_execution_date) + to_seconds(duration_seconds)
            <= TIMESTAMP '2024-04-30 06:00:00')::INT) AS chance_in_time,
       date_trunc('minute',
                  start_execution_date + to_seconds(quantile_disc(duration_seconds, 0.5) + 30))
           AS median_completion
FROM running_jobs j
LEFT JOIN (FROM job_runs SEMI JOIN complete_runs USING (job_id, job_instance)) r
       ON r.job_id = j.job_id
      AND date_trunc('second', start_execution_date) + to_seconds(duration_seconds)
          > TIMESTAMP '2024-04-30 05:00:20'
GROUP BY j.job_id, start_execution_date
