"""Data tests, freshness checks, and audits of raw tables and vendors."""
