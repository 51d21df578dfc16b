"""Structured Streaming jobs that update results incrementally as files arrive.

Late data is always accepted, so there are no watermarks. Small state is kept in Spark's state
store. State that grows with order volume is kept in partitioned tables, where a micro-batch reads
only the affected partitions. All sinks are idempotent, so batches can be replayed safely.
"""
