WITH listed AS (
    SELECT job_id, name, start_execution_date, TIMESTAMP '2024-04-30 05:10:45' AS clock
    FROM job_dim FULL JOIN running_jobs USING (job_id)
    WHERE job_id NOT IN (SELECT upper(job_id) FROM excluded_jobs)
)
SELECT job_id, coalesce(name, job_id) AS JobName, start_execution_date IS NOT NULL AS is_running,
       date_diff('second', date_trunc('second', start_execution_date), clock)::INT
           AS CurrentDuration,
       date_trunc('minute', clock + to_seconds(job_step_average_duration + 30))
           AS EstimatedCompletion,
       (SELECT max(end_time) FROM job_runs r WHERE r.job_id = l.job_id AND end_time <= clock)
           AS last_success_end,
       (SELECT min(due_time) FROM schedule_due_times d
        WHERE d.job_id = l.job_id AND due_time > clock AND due_time::DATE = clock::DATE)
           AS next_due_today,
       date_trunc('minute', clock + to_seconds(30)) AS LastRefresh,
       (SELECT string_agg(status_desc, ',' ORDER BY status_desc) FROM service_status)
           AS scheduler_status
FROM listed l LEFT JOIN remaining_seconds USING (job_id)
