WITH RECURSIVE ties AS (
    SELECT unnest([parent, child]) AS one, unnest([child, parent]) AS other
    FROM launch_pairs
    WHERE parent IN (SELECT job_id FROM defined_jobs)
), related(job_id, relative) AS (
    SELECT job_id, job_id FROM defined_jobs
    UNION
    SELECT job_id, other FROM related JOIN ties ON one = relative
)
SELECT job_id, min(relative) AS family_id, count(*) AS family_size FROM related GROUP BY job_id
