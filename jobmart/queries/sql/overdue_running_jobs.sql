SELECT job_id, CurrentDuration, ExecutionCount,
       list_sort(list(duration_seconds))[(95 * count(*) + 99) // 100] AS p95_seconds,
       count(*) FILTER (duration_seconds > CurrentDuration) AS longer_runs
FROM job_runs JOIN complete_runs USING (job_id, job_instance) JOIN active_job_etas USING (job_id)
WHERE ExecutionCount >= 5
GROUP BY job_id, CurrentDuration, ExecutionCount
HAVING CurrentDuration > p95_seconds
