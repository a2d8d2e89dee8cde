"""Statistics, plot data and quality checks over all series at once."""
