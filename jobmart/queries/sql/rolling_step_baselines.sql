SELECT DISTINCT job_id, step_id, start_time::DATE AS baseline_date,
       count(*) OVER recent AS executions,
       (sum(duration_seconds) OVER recent // count(*) OVER recent)::INT AS avg_duration_seconds
FROM step_runs SEMI JOIN complete_runs USING (job_id, job_instance)
WINDOW recent AS (PARTITION BY job_id, step_id ORDER BY start_time::DATE
                  RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
