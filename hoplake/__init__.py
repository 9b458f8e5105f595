"""A bronze, silver and gold data lake of brewery listings, built as PySpark jobs."""

__version__ = "0.1.0"
