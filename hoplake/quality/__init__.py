"""Data quality audits: raw data profiling, cleaning rule impact and post-cleaning validation."""
