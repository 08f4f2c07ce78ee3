SELECT row_number() OVER (ORDER BY start_time DESC, job_instance DESC, step_id DESC) AS position, *
FROM step_runs
WHERE job_id = (SELECT job_id FROM step_runs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
ORDER BY position
