-- Each log row once, with the reason why it can't be decoded, if there is one.
SELECT *,
       CASE WHEN run_date NOT BETWEEN 17530101 AND 99991231
                 OR try_strptime(run_date::VARCHAR, '%Y%m%d') IS NULL THEN 'bad_date'
            WHEN run_time < 0 OR run_time // 10000 > 23
                 OR run_time // 100 % 100 > 59 OR run_time % 100 > 59 THEN 'bad_time'
            WHEN run_duration < 0 THEN 'negative_duration' END AS reason
FROM (SELECT DISTINCT * REPLACE (upper(job_id) AS job_id) FROM job_history)
