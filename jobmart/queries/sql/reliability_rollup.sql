SELECT ['category_month', 'category', 'month', 'total'][grouping(category, month) + 1] AS grain,
       coalesce(category, '*') AS category_name, coalesce(month, '*') AS run_month,
       count(*) AS runs, count(*) FILTER (run_status = 1) AS succeeded,
       count(*) FILTER (run_status = 0) AS failed, count(*) FILTER (run_status = 3) AS cancelled,
       count(DISTINCT job_id) AS job_count, sum(duration_seconds)::BIGINT AS run_seconds,
       succeeded / runs AS success_rate
FROM (
    SELECT job_id, run_status, duration_seconds, category_name AS category,
           strftime(start_time, '%Y-%m') AS month
    FROM decode_history JOIN defined_jobs USING (job_id)
    WHERE step_id = 0
)
GROUP BY CUBE (category, month)
HAVING runs > 0
