WITH runs AS (
    SELECT *, sum(run_status) OVER job AS successes, row_number() OVER job AS position,
           lead(end_time) OVER job AS next_end
    FROM decode_history
    WHERE step_id = 0 AND run_status IN (0, 1)
    WINDOW job AS (PARTITION BY job_id ORDER BY start_time, instance_id)
)
SELECT arg_min(instance_id, position) AS first_instance_id, job_id,
       arg_min(end_time, position) AS failed_at, count(*) AS failures,
       arg_max_null(next_end, position) AS recovered_at,
       date_diff('second', failed_at, recovered_at) AS recovery_seconds
FROM runs
WHERE run_status = 0
GROUP BY job_id, successes
