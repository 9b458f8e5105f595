"""Models that predict missing values in listings."""
