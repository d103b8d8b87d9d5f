"""Jobs: each reads the named input tables under a base folder and returns its result DataFrame.

A job function takes ``(spark, base_dir)`` where ``base_dir`` holds one
Parquet table per input (``txn_feed.parquet``, ``merchant_feed.parquet``, ...).
Jobs that publish tables write them under the session's storage root.
"""
