"""Data quality checks and repairs for the feed and the stored tables."""
