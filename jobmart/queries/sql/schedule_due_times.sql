WITH calendars AS (
    SELECT s.* REPLACE (j.job_id AS job_id),
           try_strptime(active_start_date::VARCHAR, '%Y%m%d')::DATE AS first_day,
           try_strptime(active_end_date::VARCHAR, '%Y%m%d')::DATE AS last_day,
           epoch(try_strptime(lpad(active_start_time::VARCHAR, 6, '0'), '%H%M%S')::TIME)::BIGINT
               AS from_second,
           epoch(try_strptime(lpad(active_end_time::VARCHAR, 6, '0'), '%H%M%S')::TIME)::BIGINT
               AS to_second,
           freq_subday_interval::BIGINT
               * CASE freq_subday_type WHEN 2 THEN 1 WHEN 4 THEN 60 WHEN 8 THEN 3600 END AS every,
           unnest(generate_series(DATE '2024-04-01', DATE '2024-05-07', INTERVAL 1 DAY))::DATE
               AS due
    FROM job_schedules s JOIN defined_jobs j ON j.job_id = upper(s.job_id)
    WHERE s.enabled = 1 AND j.enabled = 1
      AND least(active_start_date, active_end_date) >= 17530101
      AND least(active_start_time, active_end_time) >= 0
      AND greatest(active_start_time, active_end_time) <= 235959
), fired AS (
    SELECT job_id, schedule_id, due,
           unnest(if(every IS NULL, [from_second],
                     generate_series(from_second, greatest(from_second, to_second), every)))
               AS second
    FROM calendars
    WHERE due BETWEEN first_day AND last_day AND from_second + to_second IS NOT NULL
      AND coalesce(every, 1) > 0
      AND CASE freq_type
          WHEN 1 THEN due = first_day
          WHEN 4 THEN freq_interval > 0 AND (due - first_day) % greatest(freq_interval, 1) = 0
          WHEN 8 THEN least(freq_recurrence_factor, freq_interval) > 0
              AND freq_interval & (1 << dayofweek(due)) <> 0
              AND (due - first_day - dayofweek(due) + dayofweek(first_day)) // 7
                  % greatest(freq_recurrence_factor, 1) = 0
          WHEN 16 THEN freq_recurrence_factor > 0 AND day(due) = freq_interval
              AND date_diff('month', first_day, due) % greatest(freq_recurrence_factor, 1) = 0
          END
)
SELECT job_id, due + to_seconds(second) AS due_time, min(schedule_id) AS schedule_id
FROM fired
GROUP BY ALL
