-- The running jobs' estimates at the clock, and at two later refreshes 70 seconds apart.
SELECT refresh::INT AS RefreshKey, job_id,
       date_diff('second', date_trunc('second', start_execution_date), clock)::INT
           AS CurrentDuration,
       execution_count AS ExecutionCount,
       job_step_average_duration::INT AS AverageDuration,
       date_trunc('minute', clock + to_seconds(AverageDuration + 30)) AS EstimatedCompletion,
       date_trunc('minute', clock + to_seconds(30)) AS RefreshDate
FROM (
    SELECT *, TIMESTAMP '2024-04-30 05:00:20' + to_seconds(70 * (refresh - 1)) AS clock
    FROM (SELECT *, unnest([1, 2, 3]) AS refresh FROM running_jobs)
)
LEFT JOIN remaining_seconds USING (job_id)
LEFT JOIN job_baselines USING (job_id)
