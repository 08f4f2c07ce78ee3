-- The steps, with ids in upper case and the step numbers that their branches name.
SELECT * REPLACE (upper(job_id) AS job_id),
       CASE on_success_action WHEN 3 THEN step_id + 1 WHEN 4 THEN on_success_step_id END
           AS after_success,
       CASE on_fail_action WHEN 3 THEN step_id + 1 WHEN 4 THEN on_fail_step_id END AS after_failure
FROM job_steps
