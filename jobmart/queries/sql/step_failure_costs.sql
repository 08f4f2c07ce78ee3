WITH tried AS (
    SELECT d.*, sql_message_id,
           count(*) FILTER (d.run_status IN (0, 2))
               OVER (PARTITION BY d.job_id, d.step_id, sql_message_id) AS errors
    FROM decode_history d JOIN checked_log USING (instance_id)
    WHERE d.step_id > 0 AND d.run_status IN (0, 1, 2, 3)
)
SELECT job_id, step_id, count(*) AS attempts, count(*) FILTER (run_status = 0) AS failures,
       count(*) FILTER (run_status = 2) AS retries, count(*) FILTER (run_status = 3) AS cancels,
       (sum(duration_seconds) FILTER (run_status <> 1))::BIGINT AS lost_seconds,
       first(sql_message_id ORDER BY errors DESC, sql_message_id) FILTER (errors > 0)
           AS usual_message_id
FROM tried
GROUP BY job_id, step_id
HAVING lost_seconds IS NOT NULL
