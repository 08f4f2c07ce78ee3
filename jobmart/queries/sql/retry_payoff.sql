SELECT job_id, step_id, retries_attempted AS retry, count(*) AS attempts,
       count(*) FILTER (run_status = 1) AS rescues, sum(duration_seconds)::BIGINT AS spent_seconds,
       rescues / attempts AS rescue_rate, retry_attempts AS retries_allowed
FROM decode_history LEFT JOIN defined_steps USING (job_id, step_id)
WHERE step_id > 0 AND run_status IN (0, 1, 2) AND retries_attempted > 0
GROUP BY job_id, step_id, retries_attempted, retry_attempts
