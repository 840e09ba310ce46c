"""Spark-native analytics for money-market fund account ledgers.

Every operator is a function from DataFrames to a lazy DataFrame built from Spark's
built-in operators, so the same code runs on a laptop or on a cluster.  The caller owns
the session; nothing runs at import time.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
