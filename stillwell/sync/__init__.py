"""Incremental loads. All series are synchronized together: one join, one aggregation and one write."""
