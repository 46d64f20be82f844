"""Fault-tolerant sinks that handle task failures, interrupted jobs and replayed batches."""
