-- Runs are clipped to each hour; the peak lies at the start of one of the pieces.
WITH pieces AS (
    SELECT hour_start, greatest(start_time, hour_start) AS begins,
           least(end_time, hour_start + INTERVAL 1 HOUR) AS ends
    FROM (SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR))
                        AS hour_start
          FROM decode_history
          WHERE step_id = 0 AND duration_seconds > 0)
), peaks AS (
    SELECT m.hour_start, count(*) AS peak_runs, m.begins AS peak_at
    FROM (SELECT DISTINCT hour_start, begins FROM pieces) m
    JOIN pieces p ON p.hour_start = m.hour_start AND p.begins <= m.begins AND m.begins < p.ends
    GROUP BY m.hour_start, m.begins
    QUALIFY row_number() OVER (PARTITION BY m.hour_start ORDER BY count(*) DESC, m.begins) = 1
)
SELECT hour_start, count(*) AS active_runs,
       sum(date_diff('second', begins, ends))::BIGINT AS busy_seconds, peak_runs, peak_at
FROM pieces JOIN peaks USING (hour_start)
GROUP BY ALL
