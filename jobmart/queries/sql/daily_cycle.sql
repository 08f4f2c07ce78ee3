-- The history stages are repeated for each day, on the log rows delivered before it.
WITH days AS (
    SELECT polled_at::DATE AS day, max(RefreshKey) AS last_key, max(RefreshDate) AS LastRefresh,
           lag(polled_at::DATE) OVER (ORDER BY polled_at::DATE) AS day_before
    FROM captures
    GROUP BY polled_at::DATE
), known AS (
    SELECT day, h.*, step_count
    FROM decode_history h JOIN job_dim USING (job_id) JOIN days ON loaded_at < day
    WHERE run_status = 1
), given AS (
    SELECT s.day, s.job_id, s.step_id, s.duration_seconds
    FROM (FROM known WHERE step_id > 0
          QUALIFY instance_id = min(instance_id)
              OVER (PARTITION BY day, job_id, step_id, start_time)) s
    JOIN (FROM known WHERE step_id = 0) r
      ON r.day = s.day AND r.job_id = s.job_id AND s.start_time BETWEEN r.start_time AND r.end_time
    QUALIFY count(DISTINCT s.step_id) OVER (PARTITION BY r.day, r.instance_id) = r.step_count
), usual AS (
    SELECT day, job_id, step_id, sum(duration_seconds) // count(*) AS seconds
    FROM given
    GROUP BY ALL
), shown AS (
    FROM captured_runs WHERE job_id NOT IN (SELECT upper(job_id) FROM excluded_jobs)
)
SELECT day AS cycle_date,
       (SELECT count(*) FROM known k WHERE k.day = d.day AND step_id = 0) AS run_count,
       (SELECT count(*) FROM shown WHERE RefreshDate < day AND RefreshDate >= day_before)
           AS purged_rows,
       (SELECT count(*) FROM shown WHERE RefreshKey <= last_key AND RefreshDate >= day)
           AS stored_rows,
       (SELECT count(*) FROM shown WHERE RefreshKey = last_key) AS view_rows,
       (SELECT sum(seconds)::BIGINT
        FROM shown JOIN usual u USING (job_id)
        WHERE RefreshKey = last_key AND u.day = d.day
          AND step_id > coalesce(last_executed_step_id, 0)) AS view_remaining_seconds,
       LastRefresh
FROM days d
