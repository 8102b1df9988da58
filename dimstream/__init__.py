"""dimstream: keep dimension tables current and report on event streams, on Spark.

The package loads landing JSON and CSV files into user and country
dimensions (setting malformed rows aside, keeping the newest version per
key, applying conditional upserts and deletes), streams JSON events from a
topic into date-partitioned Parquet with checkpointed restarts, and joins
events to the dimensions for daily activity reports.  Every step is a
function over DataFrames built from Spark SQL and Structured Streaming
expressions; the caller owns the SparkSession.
"""
