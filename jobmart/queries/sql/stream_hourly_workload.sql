SELECT hour_start, coalesce(category_name, '(unknown job)') AS category_name, count(*) AS runs_seen,
       count(*) FILTER (start_execution_date >= hour_start) AS runs_begun,
       min(start_execution_date) AS oldest_start
FROM (
    SELECT DISTINCT date_trunc('hour', polled_at) AS hour_start, upper(job_id) AS job_id,
           start_execution_date
    FROM polls
    WHERE session_id = current_session_id
      AND start_execution_date IS NOT NULL AND stop_execution_date IS NULL
)
LEFT JOIN defined_jobs USING (job_id)
GROUP BY ALL
