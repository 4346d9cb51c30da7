"""Ingest, curate and analyse frequent-flyer transactions with Spark."""

__version__ = "0.1.0"
