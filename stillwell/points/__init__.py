"""Time-series store that holds the points of all series in a single long-format table."""
