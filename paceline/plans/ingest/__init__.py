"""Telemetry ingestion: validating and publishing files, and decoding and auditing the record stream."""
