"""Structured Streaming versions of the telemetry jobs.

Sources are folders of Parquet files landed in arrival (load time) order;
each job keeps its progress in a checkpoint folder so that a restart
resumes without losing or repeating rows.
"""
