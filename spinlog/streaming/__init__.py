"""Structured Streaming jobs that incrementally update stored tables.

Observations can arrive days late and out of order, so no job uses a watermark to drop rows. Each job stores its state
in its tables. State that grows with the feed is partitioned by day, and a micro-batch reads and rewrites only the
affected days.

Each ``keep_...`` function takes a streaming DataFrame and a ``TableStore`` and returns a writer that is ready to
``start()``. The named queries replay a table from the data directory through it.
"""
