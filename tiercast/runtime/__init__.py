"""Spark sessions, the shared scratch directory and concurrent Spark actions."""
