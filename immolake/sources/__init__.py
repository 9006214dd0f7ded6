"""Readers and writers: stored tables, raw and clean batch files, the warehouse."""
