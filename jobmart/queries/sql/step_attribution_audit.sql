WITH placed AS (
    SELECT s.job_id, s.step_id, s.start_time, s.duration_seconds, count(r.job_instance) AS runs
    FROM successful_steps s
    LEFT JOIN job_runs r ON s.job_id = r.job_id AND s.start_time BETWEEN r.start_time AND r.end_time
    GROUP BY ALL
)
SELECT job_id, count(*) AS executions, count(*) FILTER (runs = 0) AS in_no_run,
       count(*) FILTER (runs = 1) AS in_one_run, count(*) FILTER (runs > 1) AS in_several_runs,
       sum(if(runs = 0, duration_seconds, 0))::BIGINT AS dropped_seconds
FROM placed
GROUP BY ALL
