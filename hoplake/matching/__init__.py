"""Entity resolution for listings with different IDs, and fuzzy matching of spelling variants."""
