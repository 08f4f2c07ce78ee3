SELECT RefreshKey, RefreshDate, count(job_id) AS running_count,
       count(EstimatedCompletion) AS estimated_count, max(EstimatedCompletion) AS latest_completion
FROM captures LEFT JOIN stream_snapshots USING (RefreshKey)
GROUP BY ALL
