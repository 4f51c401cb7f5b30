"""Structured Streaming jobs that incrementally update tables from incoming Parquet files.

Each `start_*` function returns the running query and checkpoints to `<output>/progress`, so a
restart resumes without losing or duplicating rows. Without an `interval`, the query processes all
available data and stops. With one, such as '1 minute', it keeps running on that trigger interval.
"""
