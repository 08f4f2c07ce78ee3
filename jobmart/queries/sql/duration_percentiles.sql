WITH sorted AS (
    SELECT job_id, step_id, count(*) AS n, list_sort(list(duration_seconds)) AS seconds
    FROM (SELECT job_id, job_instance, step_id, duration_seconds FROM step_runs
          UNION ALL
          SELECT job_id, job_instance, 0, duration_seconds FROM job_runs)
    SEMI JOIN complete_runs USING (job_id, job_instance)
    GROUP BY ALL
)
SELECT job_id, step_id, n AS executions, seconds[1] AS min_seconds,
       seconds[(50 * n + 99) // 100] AS p50_seconds, seconds[(90 * n + 99) // 100] AS p90_seconds,
       seconds[(99 * n + 99) // 100] AS p99_seconds, seconds[n] AS max_seconds
FROM sorted
