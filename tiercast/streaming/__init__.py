"""Structured Streaming jobs that incrementally update versioned tables.

Each job takes a stream and a dedicated folder for its tables and checkpoint, and returns the
started query. Restarting a job with the same folder resumes it from the checkpoint.

Sales can arrive months late and must still be counted, so no job uses a watermark. State that grows
only with the number of shops and days is kept in Spark's state store. State that grows with sales
volume is kept in versioned tables, where it uses no executor memory.
"""
