WITH planned AS (
    SELECT due_time, due_time + to_seconds(average_duration_seconds) AS ends
    FROM schedule_due_times LEFT JOIN job_baselines USING (job_id)
    WHERE due_time >= TIMESTAMP '2024-05-01'
), hours AS (
    SELECT range AS hour_start, range + INTERVAL 1 HOUR AS hour_end
    FROM range(TIMESTAMP '2024-05-01', TIMESTAMP '2024-05-08', INTERVAL 1 HOUR)
)
SELECT hour_start, count(*) FILTER (due_time >= hour_start) AS planned_starts,
       count(*) FILTER (due_time >= hour_start AND ends IS NULL) AS starts_without_baseline,
       coalesce(sum(date_diff('second', greatest(due_time, hour_start), least(ends, hour_end)))
                    FILTER (ends IS NOT NULL), 0)::BIGINT AS busy_seconds
FROM hours LEFT JOIN planned ON due_time < hour_end AND coalesce(ends, due_time) >= hour_start
GROUP BY hour_start
