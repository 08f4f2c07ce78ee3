SELECT * FROM open_activity WHERE job_id NOT IN (SELECT upper(job_id) FROM excluded_jobs)
