"""pitchline: football-match feed analytics on Apache Spark.

The package ingests keyed JSON match documents from a landing area, merges
them by match key, stages them as JSON Lines, loads them into Parquet match
tables and keeps a family of reports current: leaderboards, weekly goal
trends, league tables, data-quality checks, ratings and stream monitors.

Every job is a DataFrame plan; the modules are grouped as

* ``functions`` - column expressions (score parsing, week parsing, JSON text)
* ``sources``   - table and file readers
* ``operators`` - reusable DataFrame transforms (deduplication, top-k, ...)
* ``plans``     - the batch queries and jobs
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
