SELECT c.polled_at, job_id, start_execution_date,
       CASE WHEN was.polled_at IS NULL THEN 'started'
            WHEN now.polled_at IS NOT NULL THEN 'advanced'
            WHEN was.session_id = c.session_id THEN 'ended'
            ELSE 'lost' END AS change,
       if(now.polled_at IS NULL, was.last_executed_step_id, now.last_executed_step_id)
           AS last_executed_step_id
FROM captured_runs now
FULL JOIN (SELECT * REPLACE (RefreshKey + 1 AS RefreshKey) FROM captured_runs) was
    USING (RefreshKey, job_id, start_execution_date)
JOIN captures c USING (RefreshKey)
WHERE was.polled_at IS NULL OR now.polled_at IS NULL
   OR was.last_executed_step_id IS DISTINCT FROM now.last_executed_step_id
