SELECT job_id, name, count(*)::SMALLINT AS step_count
FROM defined_jobs JOIN defined_steps USING (job_id)
GROUP BY ALL
