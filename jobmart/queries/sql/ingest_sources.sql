WITH delivered(table_name, row_text) AS (
    SELECT 'job_history', t::VARCHAR
    FROM (SELECT * REPLACE (upper(job_id) AS job_id) FROM job_history) t
    UNION ALL SELECT 'jobs', t::VARCHAR FROM defined_jobs t
    UNION ALL SELECT 'job_steps', t::VARCHAR FROM defined_steps t
    UNION ALL SELECT 'job_schedules', t::VARCHAR FROM job_schedules t
    UNION ALL SELECT 'job_activity', t::VARCHAR
              FROM (SELECT * REPLACE (upper(job_id) AS job_id) FROM job_activity) t
    UNION ALL SELECT 'sessions', t::VARCHAR FROM sessions t
    UNION ALL SELECT 'excluded_jobs', upper(job_id) FROM excluded_jobs
    UNION ALL SELECT 'polls', t::VARCHAR
              FROM (SELECT * REPLACE (upper(job_id) AS job_id) FROM polls) t
    UNION ALL SELECT 'services', t::VARCHAR FROM services t
), names(table_name) AS (
    SELECT unnest(['job_history', 'jobs', 'job_steps', 'job_schedules', 'job_activity', 'sessions',
                   'excluded_jobs', 'polls', 'services'])
)
SELECT table_name,
       count(row_text) AS rows_read,
       rows_read - count(DISTINCT row_text) AS rows_repeated,
       if(table_name = 'job_history', (SELECT count(*) FROM history_quarantine), 0)
           AS rows_rejected,
       count(DISTINCT row_text)
           - if(table_name = 'job_history', (SELECT count(*) FROM history_quarantine), 0)
           AS rows_landed
FROM names LEFT JOIN delivered USING (table_name)
GROUP BY table_name
