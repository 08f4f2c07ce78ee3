-- Each job's deadlines, as the time since midnight.
SELECT upper(job_id) AS job_id,
       to_seconds(deadline_time // 10000 * 3600 + deadline_time // 100 % 100 * 60
                  + deadline_time % 100) AS since_midnight
FROM job_deadlines
WHERE deadline_time BETWEEN 0 AND 235959 AND deadline_time // 100 % 100 < 60
  AND deadline_time % 100 < 60
