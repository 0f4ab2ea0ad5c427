"""fieldhouse: a Spark-native analytics engine for fantasy-football league data.

The package turns provider feeds (raw JSON files and topic messages) into a
star-schema warehouse kept as Parquet snapshots, scores stat lines, compares
projection sources and answers leaderboard, trend, team and injury reports.
Every job is a DataFrame plan; nothing is collected to the Spark driver.

Layout:

* ``sources``   - table, raw-zone and topic readers and snapshot writers
* ``functions`` - column expressions (labels, scoring, JSON helpers, object keys)
* ``operators`` - reusable DataFrame building blocks (filters, joins, merges, top-k)
* ``plans``     - the jobs themselves, as functions of DataFrames
* ``streaming`` - Structured Streaming consumers of the feed topics
* ``jobs``      - entry points taking ``(spark, root)`` that read a table folder
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
