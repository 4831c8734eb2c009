"""Reusable DataFrame transformations for building jobs.

All operators are designed for skewed input, where a single hot key may account for a third of the rows. Hot keys are
pre-aggregated before a shuffle or split into slices, bins or tiles. Window partitions are always bounded in size,
either by the number of calendar periods or by a constant.
"""
