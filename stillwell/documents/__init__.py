"""Parse sites, series and points from tables of WaterML responses."""
