"""Retail transaction analytics on Spark: publishing, ingestion, clustering and scoring."""

__version__ = "0.1.0"
