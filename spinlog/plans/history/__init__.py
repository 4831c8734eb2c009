"""Reconstruct snapshots and histories from the sparse change logs and the feed."""
