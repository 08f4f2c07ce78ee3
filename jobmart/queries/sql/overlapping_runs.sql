WITH runs AS (
    FROM decode_history WHERE step_id = 0
)
SELECT r.instance_id, r.job_id, r.start_time, e.instance_id AS earlier_instance_id,
       date_diff('second', r.start_time, least(r.end_time, e.end_time)) AS overlap_seconds
FROM runs r
JOIN runs e ON e.job_id = r.job_id AND r.start_time BETWEEN e.start_time AND e.end_time
WHERE (e.start_time, e.instance_id) < (r.start_time, r.instance_id)
QUALIFY row_number() OVER (
    PARTITION BY r.instance_id ORDER BY e.end_time DESC, e.instance_id DESC) = 1
