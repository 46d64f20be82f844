"""Structured Streaming jobs whose output does not depend on batch boundaries, replays or restarts.

Each job takes a streaming DataFrame and a :class:`~paceline.streaming.job.StreamJob`. A companion query function
takes ``(spark, data_dir)``, runs the job to completion over an input table and returns the stored output.
"""
