-- Each capture's running jobs with their estimates.
SELECT *, date_trunc('minute', polled_at + to_seconds(AverageDuration + 30)) AS EstimatedCompletion
FROM (
    SELECT r.*, average_duration_seconds,
           date_diff('second', date_trunc('second', start_execution_date),
                     date_trunc('second', polled_at))::INT AS CurrentDuration,
           execution_count AS ExecutionCount,
           (SELECT sum(avg_duration_seconds)::INT
            FROM step_baselines b
            WHERE b.job_id = r.job_id AND b.step_id > coalesce(last_executed_step_id, 0))
               AS AverageDuration
    FROM captured_runs r LEFT JOIN job_baselines USING (job_id)
    WHERE job_id NOT IN (SELECT upper(job_id) FROM excluded_jobs)
)
