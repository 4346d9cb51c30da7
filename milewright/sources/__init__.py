"""Readers and writers for input tables, landing folders, scratch space and output tables."""
