"""Schema definitions, vendor data parsers and the Parquet tables that jobs write."""
