"""Vectorized kernels that Spark tasks run on one bounded batch of rows at a time."""
