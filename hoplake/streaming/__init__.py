"""Structured Streaming jobs that keep stored tables up to date across restarts.

No job uses a watermark, so late-arriving records are always processed. State therefore grows with
the number of keys and is stored on disk: in Parquet tables or, on a cluster, in RocksDB.
"""
