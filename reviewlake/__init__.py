"""reviewlake: a Spark-native lake for local-business review exports.

Raw newline-delimited JSON about businesses, reviews, users, tips and
check-ins is landed into a bronze area, cleaned into partitioned silver
Parquet and reloaded into typed gold catalog tables.  Every step is a
DataFrame operator on Spark's public API, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
