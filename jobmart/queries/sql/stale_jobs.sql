SELECT job_id, name, max(end_time) AS last_run_end,
       max(end_time) FILTER (run_status = 1) AS last_success_end,
       CASE WHEN last_run_end IS NULL THEN 'never_ran'
            WHEN last_run_end >= TIMESTAMP '2024-04-16 05:00:20' THEN 'failing'
            ELSE 'idle' END AS reason
FROM defined_jobs LEFT JOIN (FROM decode_history WHERE step_id = 0) USING (job_id)
WHERE enabled = 1
GROUP BY job_id, name
HAVING (last_success_end >= TIMESTAMP '2024-04-16 05:00:20') IS NOT TRUE
