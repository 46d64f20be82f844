"""Paceline: cycling telemetry on Spark, from CSV ingestion to red-zone analytics."""

__version__ = "0.1.0"
