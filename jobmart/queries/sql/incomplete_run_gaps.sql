WITH incomplete AS (
    SELECT job_id, job_instance, step_count::INT AS step_count
    FROM job_runs ANTI JOIN complete_runs USING (job_id, job_instance)
), listed AS (
    SELECT job_id, job_instance, step_count, step_id, bool_or(ran) AS ran,
           NOT bool_and(ran) AS defined
    FROM (SELECT i.*, step_id, true AS ran
          FROM incomplete i JOIN step_runs USING (job_id, job_instance)
          UNION ALL
          SELECT i.*, step_id, false FROM incomplete i JOIN defined_steps USING (job_id))
    GROUP BY ALL
)
SELECT job_id, job_instance, step_count, (count(*) FILTER (ran))::INT AS step_execution_count,
       coalesce(string_agg(step_id, ',' ORDER BY step_id) FILTER (NOT ran), '') AS missing_steps,
       coalesce(string_agg(step_id, ',' ORDER BY step_id) FILTER (NOT defined), '') AS extra_steps
FROM listed
GROUP BY ALL
