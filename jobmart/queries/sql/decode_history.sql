SELECT instance_id, job_id, step_id, step_name, start_time,
       start_time + to_seconds(duration_seconds) AS end_time,
       duration_seconds, run_status, retries_attempted, loaded_at
FROM (
    SELECT *,
           try_strptime(run_date || lpad(run_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') AS start_time,
           run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100
               AS duration_seconds
    FROM checked_log
    WHERE reason IS NULL
)
