WITH RECURSIVE reached(origin, node, hops) USING KEY (origin, node) AS (
    SELECT parent, child, 1 FROM launch_pairs
    UNION ALL
    SELECT r.origin, p.child, min(r.hops) + 1
    FROM reached r
    JOIN launch_pairs p ON p.parent = r.node
    ANTI JOIN recurring.reached seen ON seen.origin = r.origin AND seen.node = p.child
    GROUP BY ALL
)
SELECT origin AS job_id, node AS downstream_job_id, hops FROM reached
