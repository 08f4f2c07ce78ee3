SELECT job_id, start_execution_date, polled_at AS alerted_at, CurrentDuration,
       average_duration_seconds
FROM captured_estimates
WHERE CurrentDuration > 2 * average_duration_seconds
QUALIFY polled_at = min(polled_at) OVER (PARTITION BY job_id, start_execution_date)
