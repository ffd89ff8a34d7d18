"""Table schemas, loaders, CSV upload ingestion and sinks."""
