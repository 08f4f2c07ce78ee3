-- Every step that a step reaches by one or more links, by any links and by success links alone.
WITH RECURSIVE links AS (
    SELECT job_id, step_id, target, unnest(if(on_success, [false, true], [false])) AS clean
    FROM (SELECT job_id, step_id, unnest([after_success, after_failure]) AS target,
                 unnest([true, false]) AS on_success
          FROM defined_steps)
    WHERE (job_id, target) IN (SELECT (job_id, step_id) FROM defined_steps)
), reached(job_id, clean, origin, step_id, hops) USING KEY (job_id, clean, origin, step_id) AS (
    SELECT DISTINCT job_id, clean, step_id, target, 1 FROM links
    UNION ALL
    SELECT r.job_id, r.clean, r.origin, l.target, min(r.hops) + 1
    FROM reached r
    JOIN links l USING (job_id, clean, step_id)
    ANTI JOIN recurring.reached seen
           ON seen.job_id = r.job_id AND seen.clean = r.clean AND seen.origin = r.origin
          AND seen.step_id = l.target
    GROUP BY ALL
)
SELECT * FROM reached
