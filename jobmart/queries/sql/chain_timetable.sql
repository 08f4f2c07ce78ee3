WITH RECURSIVE due AS (
    SELECT job_id AS origin, due_time FROM schedule_due_times WHERE due_time::DATE = '2024-05-01'
), waits AS (
    SELECT e.job_id AS parent, e.child_job_id AS child,
           coalesce(sum(avg_duration_seconds), 0)::BIGINT AS wait
    FROM (SELECT DISTINCT job_id, step_id, child_job_id FROM job_launch_edges) e
    LEFT JOIN step_baselines b ON b.job_id = e.job_id AND b.step_id < e.step_id
    WHERE e.child_job_id IS NOT NULL
    GROUP BY e.job_id, e.step_id, e.child_job_id
), reached(origin, node, seconds) USING KEY (origin, node) AS (
    SELECT DISTINCT origin, origin, 0::BIGINT FROM due
    UNION ALL
    SELECT r.origin, w.child, min(r.seconds + w.wait)
    FROM reached r
    JOIN waits w ON w.parent = r.node
    LEFT JOIN recurring.reached seen ON seen.origin = r.origin AND seen.node = w.child
    WHERE seen.seconds IS NULL OR r.seconds + w.wait < seen.seconds
    GROUP BY ALL
), planned AS (
    SELECT origin AS root_job_id, due_time, node AS job_id,
           due_time + to_seconds(seconds) AS start_time,
           due_time + to_seconds(seconds + coalesce(average_duration_seconds, 0)) AS end_time,
           average_duration_seconds IS NOT NULL AS has_baseline,
           (SELECT min(due_time::DATE + later + since_midnight)
            FROM (SELECT *, unnest([0, 1]) AS later FROM valid_deadlines) d
            WHERE d.job_id = node AND due_time::DATE + later + since_midnight >= due_time) AS deadline
    FROM due JOIN reached USING (origin) LEFT JOIN job_baselines b ON b.job_id = node
)
SELECT *, date_diff('second', end_time, deadline) AS slack_seconds FROM planned
