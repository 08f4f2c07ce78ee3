WITH flagged AS (
    SELECT *, step_name IS DISTINCT FROM lag(step_name) OVER step AS renamed
    FROM decode_history
    WHERE step_id > 0
    WINDOW step AS (PARTITION BY job_id, step_id ORDER BY start_time, instance_id)
), numbered AS (
    SELECT *, (sum(renamed::INT) OVER step)::INT AS version
    FROM flagged
    WINDOW step AS (PARTITION BY job_id, step_id ORDER BY start_time, instance_id)
)
SELECT job_id, step_id, version, step_name, min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY job_id, step_id ORDER BY version) AS valid_to,
       count(*) AS log_rows
FROM numbered
GROUP BY job_id, step_id, version, step_name
