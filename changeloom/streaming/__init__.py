"""Structured Streaming jobs: the same operators as the batch jobs, run per
micro-batch under ``foreachBatch`` with checkpointed progress."""
