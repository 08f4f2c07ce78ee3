SELECT job_id, start_execution_date, count(*) AS estimates,
       arg_min(EstimatedCompletion, RefreshKey) AS first_estimate,
       arg_max(EstimatedCompletion, RefreshKey) AS last_estimate,
       date_diff('second', first_estimate, last_estimate) AS slip_seconds,
       count(*) FILTER (EstimatedCompletion > previous) AS postponements
FROM (
    SELECT *, lag(EstimatedCompletion) OVER (
                  PARTITION BY job_id, start_execution_date ORDER BY RefreshKey) AS previous
    FROM captured_estimates
    WHERE EstimatedCompletion IS NOT NULL
)
GROUP BY job_id, start_execution_date
