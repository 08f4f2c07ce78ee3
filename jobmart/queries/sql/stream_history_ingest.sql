SELECT c.loaded_at::DATE AS load_date, count(d.instance_id) AS stored_rows,
       count(reason) AS quarantined_rows,
       count(*) FILTER (d.loaded_at > end_time + INTERVAL 1 HOUR) AS late_rows,
       coalesce(sum(duration_seconds), 0)::BIGINT AS stored_seconds
FROM checked_log c LEFT JOIN decode_history d USING (instance_id)
GROUP BY ALL
