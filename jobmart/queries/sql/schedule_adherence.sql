SELECT d.job_id, due_time,
       CASE WHEN bool_or(start_time >= due_time) THEN 'started'
            WHEN bool_or(end_time > due_time) THEN 'busy'
            ELSE 'missed' END AS verdict,
       date_diff('second', due_time, min(start_time) FILTER (start_time >= due_time))::INT
           AS delay_seconds
FROM schedule_due_times d
LEFT JOIN (FROM decode_history WHERE step_id = 0) r
       ON r.job_id = d.job_id AND start_time <= due_time + to_seconds(59) AND end_time >= due_time
WHERE due_time < TIMESTAMP '2024-04-30'
GROUP BY d.job_id, due_time
