"""Incremental forms of the jobs with Spark Structured Streaming.

Every job reads a stream with a declared schema, keeps its progress (and any
running state) in a checkpoint on shared storage, and writes through sinks
that are exactly-once: Spark's file sink for appends, or a changelog written
per micro-batch with dynamic partition overwrite, so a replayed batch
replaces its own output instead of adding to it.
"""
