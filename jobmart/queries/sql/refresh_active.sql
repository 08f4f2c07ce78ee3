SELECT * FROM estimates_by_clock WHERE RefreshKey <= 2
