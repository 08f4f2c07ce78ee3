-- One row per capture, with its key, its session and its time to the minute.
SELECT (row_number() OVER (ORDER BY polled_at))::INT AS RefreshKey, polled_at,
       max(current_session_id) AS session_id,
       date_trunc('minute', polled_at + to_seconds(30)) AS RefreshDate
FROM polls
GROUP BY polled_at
