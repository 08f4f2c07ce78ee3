WITH flagged AS (
    SELECT *, end_time > lag(end_time) OVER (PARTITION BY job_id ORDER BY end_time)
                         + INTERVAL 30 MINUTE AS opens
    FROM decode_history
    WHERE step_id > 0 AND run_status IN (0, 2)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id ORDER BY end_time) AS burst
    FROM flagged
)
SELECT job_id, min(end_time) AS first_failure, max(end_time) AS last_failure, count(*) AS failures,
       count(DISTINCT step_id)::INT AS steps_hit
FROM numbered
GROUP BY job_id, burst
HAVING failures >= 3
