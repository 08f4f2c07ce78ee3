WITH RECURSIVE links AS (
    SELECT DISTINCT run_id AS parent, child_instance_id AS child
    FROM launch_run_links JOIN owned_steps USING (instance_id)
    WHERE run_id <> child_instance_id
), reached(root, node, hops) USING KEY (root, node) AS (
    SELECT DISTINCT parent, parent, 0 FROM links WHERE parent NOT IN (SELECT child FROM links)
    UNION ALL
    SELECT r.root, l.child, min(r.hops) + 1
    FROM reached r
    JOIN links l ON l.parent = r.node
    ANTI JOIN recurring.reached seen ON seen.root = r.root AND seen.node = l.child
    GROUP BY ALL
)
SELECT head.instance_id, head.job_id, head.start_time, count(*) AS runs,
       count(*) FILTER (member.run_status = 0) AS failed_runs, max(hops) AS depth,
       max(member.end_time) AS cascade_end
FROM reached
JOIN decode_history head ON head.instance_id = root
JOIN decode_history member ON member.instance_id = node
GROUP BY ALL
