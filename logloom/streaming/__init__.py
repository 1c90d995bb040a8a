"""Change streams on tables, standing ingest, and the gated merge."""
