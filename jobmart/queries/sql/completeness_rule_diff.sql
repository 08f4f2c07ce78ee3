SELECT job_id, job_instance, job_step_count, step_execution_count AS distinct_steps, executed_steps,
       c.job_instance IS NOT NULL AS is_complete, executed_steps = job_step_count AS is_strict
FROM run_step_coverage
JOIN completed_step_counts USING (job_id, job_instance)
LEFT JOIN complete_runs c USING (job_id, job_instance)
WHERE is_complete OR is_strict
