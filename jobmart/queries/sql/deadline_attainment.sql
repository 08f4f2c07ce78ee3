WITH runs AS (
    SELECT instance_id, job_id, end_time, run_status, min(day + since_midnight) AS deadline
    FROM (SELECT *, unnest([start_time::DATE, start_time::DATE + 1]) AS day FROM decode_history)
    JOIN valid_deadlines USING (job_id)
    WHERE step_id = 0 AND end_time <= TIMESTAMP '2024-04-30 05:00:20'
      AND day + since_midnight >= start_time
    GROUP BY ALL
), settled AS (
    SELECT job_id, deadline, count(*) AS runs,
           min(min(end_time) FILTER (run_status = 1))
               OVER (PARTITION BY job_id ORDER BY deadline DESC) AS delivered_at
    FROM runs
    GROUP BY job_id, deadline
)
SELECT *,
       CASE WHEN delivered_at IS NULL THEN 'undelivered'
            WHEN delivered_at > deadline THEN 'late' ELSE 'met' END AS verdict,
       date_diff('second', least(deadline, delivered_at), delivered_at) AS late_seconds
FROM settled
WHERE deadline <= TIMESTAMP '2024-04-30 05:00:20'
