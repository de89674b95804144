"""Structured Streaming jobs.

Each job stores its tables and checkpoint in one directory and resumes from it on restart.
``start`` processes the available data and stops, or runs continuously if given a trigger interval.

These jobs accept arbitrarily late data, so they set no watermark and their state grows with the
number of keys seen. State is stored in RocksDB or in Parquet tables, never on the heap.
"""
