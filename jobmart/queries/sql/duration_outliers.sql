WITH runs AS (
    FROM job_runs SEMI JOIN complete_runs USING (job_id, job_instance)
), medians AS (
    SELECT job_id, list_sort(list(duration_seconds))[(count(*) + 1) // 2] AS median_seconds
    FROM runs
    GROUP BY job_id
    HAVING count(*) >= 10
), spreads AS (
    SELECT job_id, median_seconds,
           list_sort(list(abs(duration_seconds - median_seconds)))[(count(*) + 1) // 2]
               AS mad_seconds
    FROM runs JOIN medians USING (job_id)
    GROUP BY job_id, median_seconds
)
SELECT job_id, job_instance, duration_seconds, median_seconds, mad_seconds,
       if(duration_seconds > median_seconds, 'slow', 'fast') AS direction
FROM runs JOIN spreads USING (job_id)
WHERE abs(duration_seconds - median_seconds) > 5 * greatest(mad_seconds, 1)::BIGINT
