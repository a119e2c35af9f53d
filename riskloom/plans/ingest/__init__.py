"""Raw data ingestion: casting, unioning, deduplication and downcasting."""
