"""Readers and writers: input tables, CSV files, bundles, exports and stored tables."""
