"""Structured Streaming jobs that incrementally update tables as files arrive.

Chain data can arrive arbitrarily late, so most jobs cannot set a watermark, and Spark's state
store would retain the full history on the executors. These jobs store history in tables instead,
partitioned by time where that lets a micro-batch prune most of it. Bounded state stays in the
state store.
"""
