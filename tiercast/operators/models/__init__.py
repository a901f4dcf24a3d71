"""Alternatives to exponential smoothing: baselines, intermittent demand and global models."""
