"""Materialized tables kept in sync with the append-only raw table and the vendor."""
