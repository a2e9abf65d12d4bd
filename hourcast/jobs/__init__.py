"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the input tables
(`<folder>/<table>.parquet`) and returns its result as a DataFrame.  Jobs
that write tables put them under a fresh folder inside the session's
checkpoint folder unless a location is given.
"""
