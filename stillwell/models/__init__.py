"""Models trained on sensor readings."""
