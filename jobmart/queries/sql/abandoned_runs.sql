WITH cut_off AS (
    SELECT a.session_id, upper(a.job_id) AS job_id, a.start_execution_date,
           arg_min(s.agent_start_date, s.session_id) AS restarted_at
    FROM job_activity a JOIN sessions s ON s.session_id > a.session_id
    WHERE a.start_execution_date IS NOT NULL AND a.stop_execution_date IS NULL
    GROUP BY ALL
)
SELECT c.*, count(h.instance_id) AS logged_steps,
       coalesce(sum(h.duration_seconds), 0)::BIGINT AS logged_seconds
FROM cut_off c
LEFT JOIN (FROM decode_history WHERE step_id > 0 AND run_status = 1) h
       ON h.job_id = c.job_id AND h.start_time < c.restarted_at
      AND h.start_time >= date_trunc('second', c.start_execution_date)
GROUP BY ALL
