SELECT time_bucket(INTERVAL 15 MINUTE, end_time) - to_minutes(back) AS period_start, category_name,
       count(*) AS runs, count(*) FILTER (run_status = 0) AS failures,
       failures / runs AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM decode_history WHERE step_id = 0)
JOIN defined_jobs USING (job_id)
GROUP BY period_start, category_name
