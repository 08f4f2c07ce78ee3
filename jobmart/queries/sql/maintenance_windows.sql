WITH pieces AS (
    SELECT database_name, start_time, end_time,
           unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM decode_history JOIN defined_steps USING (job_id, step_id)
    WHERE step_id > 0 AND run_status <> 4 AND duration_seconds > 0 AND database_name IS NOT NULL
), weekly AS (
    SELECT database_name, (isodow(hour_start) - 1) * 24 + hour(hour_start) AS week_hour,
           sum(date_diff('second', greatest(start_time, hour_start),
                         least(end_time, hour_start + INTERVAL 1 HOUR))) AS seconds
    FROM pieces
    GROUP BY ALL
), windows AS (
    SELECT database_name, opens,
           sum(if((week_hour - opens + 168) % 168 < 4, seconds, 0))::BIGINT AS busy_seconds,
           sum(if((week_hour - opens + 172) % 168 < 12, seconds, 0)) AS around
    FROM (SELECT *, unnest(range(168))::INT AS opens FROM weekly)
    GROUP BY ALL
)
SELECT database_name, opens // 24 AS weekday, opens % 24 AS start_hour, busy_seconds
FROM windows
QUALIFY row_number() OVER (PARTITION BY database_name ORDER BY busy_seconds, around, opens) = 1
