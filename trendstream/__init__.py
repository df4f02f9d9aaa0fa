"""Trend analytics on social-media posts, built on Spark DataFrames.

The same operators run on tables (backfills, serving queries) and on streams
(continuous windowed counts with watermarks).  Sub-packages:

- ``functions``  column expressions: event time, tokens, keyword match, hashtags
- ``sources``    tables, the status topic (Kafka or a file replay), the feed
- ``operators``  windowed counts, country resolution, ranking, heavy hitters
- ``plans``      whole jobs over a data folder: backfills and serving panels
- ``streaming``  streaming counts, result-table sinks and the processor

``python -m trendstream`` runs any job over a data folder or serves the processor.
"""

__version__ = "0.1.0"
