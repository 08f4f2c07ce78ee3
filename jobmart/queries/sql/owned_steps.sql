-- The step rows that belong to a run by log order, with the id of that run's outcome row.
SELECT s.*, o.instance_id AS run_id
FROM (FROM decode_history WHERE step_id > 0 AND run_status <> 4) s
ASOF JOIN (FROM decode_history WHERE step_id = 0) o
       ON o.job_id = s.job_id AND s.instance_id < o.instance_id
WHERE s.start_time >= o.start_time
