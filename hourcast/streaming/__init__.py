"""Structured Streaming jobs over landing folders of Parquet drops.

Micro-batches run the same DataFrame operators as the batch jobs inside
`foreachBatch`.  Each batch writes its output under its own batch folder
with overwrite, so a batch replayed after a failure replaces its own
earlier attempt instead of adding rows twice; together with the query's
checkpoint this gives exactly-once results across stops and restarts.
"""
