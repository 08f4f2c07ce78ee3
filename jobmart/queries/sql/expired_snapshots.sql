SELECT s.*
FROM stream_snapshots s JOIN captures USING (RefreshKey)
WHERE RefreshDate < TIMESTAMP '2024-04-30'
