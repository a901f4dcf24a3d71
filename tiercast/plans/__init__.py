"""Idempotent batch jobs that take paths, compose operators and write outputs."""
