"""Catalogue profiling: data quality checks, drift detection and statistics for the feature study."""
