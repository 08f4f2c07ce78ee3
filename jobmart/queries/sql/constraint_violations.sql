WITH counted AS (
    SELECT c.job_id, c.step_id, c.run_date, c.run_time,
           if(count(*) > 1, count(*), 0) AS repeated_key,
           count(*) FILTER (c.reason IN ('bad_date', 'bad_time')) AS null_start_time,
           count(*) FILTER (c.run_duration < 0) AS null_duration_seconds
    FROM job_history JOIN checked_log c USING (instance_id)
    WHERE c.step_id > 0 AND c.run_status = 1
    GROUP BY ALL
)
SELECT *
FROM counted
UNPIVOT (row_count FOR violation IN (repeated_key, null_start_time, null_duration_seconds))
WHERE row_count > 0
