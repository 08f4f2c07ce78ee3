SELECT a.session_id, upper(a.job_id) AS job_id, o.instance_id, o.run_status,
       date_diff('second', o.end_time, date_trunc('second', a.stop_execution_date)) AS gap_seconds
FROM job_activity a
LEFT JOIN (FROM decode_history WHERE step_id = 0) o
       ON o.job_id = upper(a.job_id) AND o.start_time = date_trunc('second', a.start_execution_date)
WHERE a.start_execution_date IS NOT NULL AND a.stop_execution_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY a.session_id, upper(a.job_id) ORDER BY abs(gap_seconds), o.instance_id) = 1
