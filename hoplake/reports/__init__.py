"""Reports on listing distribution, change history and ingestion performance."""
