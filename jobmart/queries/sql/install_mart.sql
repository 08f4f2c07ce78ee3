SELECT table_name, column_count,
       CASE table_name WHEN 'job_dim' THEN (SELECT count(*) FROM job_dim)
                       WHEN 'excluded_jobs' THEN (SELECT count(*) FROM excluded_jobs)
                       ELSE 0 END AS row_count
FROM (VALUES ('job_dim', 3), ('job_runs', 8), ('step_runs', 8), ('complete_runs', 2),
             ('step_baselines', 4), ('job_baselines', 4), ('snapshots', 6), ('refresh_log', 2),
             ('excluded_jobs', 1)) AS installed(table_name, column_count)
