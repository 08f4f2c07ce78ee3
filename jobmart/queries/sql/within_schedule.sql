SELECT DISTINCT instance_id, h.job_id, step_id, start_time, run_status
FROM decode_history h JOIN job_schedules s ON upper(s.job_id) = h.job_id
WHERE enabled = 1 AND freq_type = 8 AND freq_recurrence_factor = 1
  AND freq_interval & (1 << dayofweek(start_time)) <> 0
  AND strftime(start_time, '%Y%m%d')::INT BETWEEN active_start_date AND active_end_date
  AND strftime(start_time, '%H%M%S')::INT BETWEEN active_start_time AND active_end_time
