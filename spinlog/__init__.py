"""Playlist history on Apache Spark.

Crawlers report which videos they saw in which playlists. This package normalizes those observations into id-keyed
dimension tables and daily change logs, updates them incrementally, matches songs to a catalog of recordings, and
provides chart and history queries.
"""

__version__ = "0.2.0"
