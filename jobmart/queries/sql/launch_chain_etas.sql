WITH RECURSIVE waits AS (
    SELECT e.job_id AS parent, e.child_job_id AS child,
           r.job_id IS NOT NULL AND e.step_id > coalesce(last_executed_step_id, 0) AS is_to_come,
           coalesce(sum(avg_duration_seconds), 0)::BIGINT AS from_start,
           coalesce(sum(avg_duration_seconds)
                        FILTER (b.step_id > coalesce(last_executed_step_id, 0)),
                    0)::BIGINT AS from_now
    FROM (SELECT DISTINCT job_id, step_id, child_job_id FROM job_launch_edges) e
    LEFT JOIN running_jobs r ON r.job_id = e.job_id
    LEFT JOIN step_baselines b ON b.job_id = e.job_id AND b.step_id < e.step_id
    WHERE e.child_job_id IS NOT NULL
    GROUP BY e.job_id, e.step_id, e.child_job_id, is_to_come
), reached(origin, node, seconds) USING KEY (origin, node) AS (
    SELECT parent, child, min(from_now) FROM waits WHERE is_to_come AND parent <> child GROUP BY ALL
    UNION ALL
    SELECT r.origin, w.child, min(r.seconds + w.from_start)
    FROM reached r
    JOIN waits w ON w.parent = r.node AND w.child <> r.origin
    LEFT JOIN recurring.reached seen ON seen.origin = r.origin AND seen.node = w.child
    WHERE seen.seconds IS NULL OR r.seconds + w.from_start < seen.seconds
    GROUP BY ALL
)
SELECT origin AS job_id, node AS downstream_job_id, seconds AS starts_in_seconds,
       date_trunc('minute', TIMESTAMP '2024-04-30 05:00:20'
                            + to_seconds(seconds + average_duration_seconds + 30))
           AS EstimatedCompletion
FROM reached LEFT JOIN job_baselines b ON b.job_id = node
