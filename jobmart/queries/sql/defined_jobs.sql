-- The jobs, with ids in upper case.
SELECT * REPLACE (upper(job_id) AS job_id) FROM jobs
