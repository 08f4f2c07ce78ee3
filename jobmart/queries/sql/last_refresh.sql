SELECT max(RefreshDate) AS LastRefresh FROM captures
