"""Ingestion of vendor bars and the company list into a warehouse."""
