WITH errors AS (
    SELECT e.job_id, date_diff('second', max(r.end_time), EstimatedCompletion) AS by_steps,
           date_diff('second', max(r.end_time), date_trunc(
               'minute', start_execution_date + to_seconds(average_duration_seconds + 30)))
               AS by_job
    FROM captured_estimates e
    JOIN job_runs r
      ON r.job_id = e.job_id AND r.start_time = date_trunc('second', start_execution_date)
    WHERE EstimatedCompletion IS NOT NULL
    GROUP BY RefreshKey, e.job_id, start_execution_date, average_duration_seconds,
             EstimatedCompletion
)
SELECT job_id, count(*) AS forecasts, avg(abs(by_steps)) AS step_mae, avg(abs(by_job)) AS job_mae,
       avg(by_steps) AS step_bias, avg(by_job) AS job_bias
FROM errors
GROUP BY ALL
