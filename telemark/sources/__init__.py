"""Table readers, declared schemas, JSON ingestion and storage folders."""
