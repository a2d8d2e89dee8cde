"""Catalog, synchronize and analyze water-sensor time series on Spark."""

__version__ = "0.1.0"
