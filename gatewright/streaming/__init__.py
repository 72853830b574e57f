"""Structured Streaming jobs for the quality gate and its monitors.

Each job stores its checkpoint and tables in one folder and resumes from there on restart.
Late rows must never be dropped, so no job sets a watermark. State is therefore unbounded and
is kept on disk in RocksDB.
"""
