SELECT RefreshKey, job_id, CurrentDuration, ExecutionCount, AverageDuration, EstimatedCompletion
FROM captured_estimates
