"""Sources: raw tables, CSV records rebuilt from delivered lines, schema
inference and evolution, and incremental ingest."""
