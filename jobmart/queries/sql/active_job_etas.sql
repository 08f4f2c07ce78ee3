SELECT * EXCLUDE (RefreshKey, RefreshDate) FROM estimates_by_clock WHERE RefreshKey = 1
