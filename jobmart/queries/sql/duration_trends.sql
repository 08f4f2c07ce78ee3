SELECT job_id, count(*) AS runs, avg(duration_seconds) AS mean_seconds,
       regr_slope(duration_seconds, epoch(start_time)) * 86400 AS seconds_per_day
FROM job_runs SEMI JOIN complete_runs USING (job_id, job_instance)
GROUP BY job_id
HAVING runs >= 10 AND count(DISTINCT start_time) > 1
