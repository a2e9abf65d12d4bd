"""hourcast: hourly weather-forecast ETL on Spark.

Flattens landed forecast responses (nested JSON) into typed hourly rows,
validates them, numbers them without gaps, publishes snapshots atomically,
loads delivered CSV files into an append-only history table, and runs the
same transforms as Structured Streaming jobs.
"""
