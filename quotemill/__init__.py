"""Ingest daily stock prices and build risk and performance tables with Spark."""

__version__ = "0.1.0"
