"""Structured Streaming jobs over the booking extract and the scoring log.

Sources are file streams read in load order, a bounded number of files per micro-batch. Sinks
are either Spark's exactly-once file sink or :class:`~innsight.streaming.sinks.CommitLogSink`,
which makes ``foreachBatch`` writes idempotent under replay.
"""
