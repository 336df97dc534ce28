"""Structured Streaming jobs over the feeds.

Rows can arrive arbitrarily late or more than once, and none may be dropped, so no job uses a
watermark. State that is bounded per SKU is kept in Spark's state store. State that grows over time
would make that store unbounded, so it is kept in Parquet tables, from which each micro-batch reads only
the affected partitions. All updates are idempotent, so they can be retried safely after a failure.
"""
