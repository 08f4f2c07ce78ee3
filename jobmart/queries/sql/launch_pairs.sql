-- Which job starts which, each pair once.
SELECT DISTINCT job_id AS parent, child_job_id AS child
FROM job_launch_edges
WHERE child_job_id IS NOT NULL
