WITH tried AS (
    SELECT instance_id, job_id, step_id, database_name, duration_seconds, start_time, end_time
    FROM decode_history JOIN defined_steps USING (job_id, step_id)
    WHERE step_id > 0 AND run_status <> 4 AND database_name IS NOT NULL
), by_hour AS (
    SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM tried
)
SELECT a.* EXCLUDE (start_time, end_time), count(b.instance_id) AS others_active
FROM tried a
LEFT JOIN by_hour b
       ON b.database_name = a.database_name AND b.hour_start = date_trunc('hour', a.start_time)
      AND b.job_id <> a.job_id AND b.start_time <= a.start_time AND a.start_time < b.end_time
GROUP BY ALL
