SELECT job_id, job_instance, duration_seconds, count(*) OVER earlier AS earlier_runs,
       (sum(duration_seconds) OVER earlier // count(*) OVER earlier)::INT AS forecast_seconds,
       forecast_seconds - duration_seconds AS error_seconds
FROM job_runs SEMI JOIN complete_runs USING (job_id, job_instance)
WINDOW earlier AS (
    PARTITION BY job_id ORDER BY job_instance ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
