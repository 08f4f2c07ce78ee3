SELECT RefreshKey, coalesce(name, job_id) AS JobName, s.* EXCLUDE (RefreshKey, job_id)
FROM stream_snapshots s LEFT JOIN job_dim USING (job_id)
WHERE RefreshKey = (SELECT count(*) FROM captures)
