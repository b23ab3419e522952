"""PySpark analytics for a game studio: from raw feeds to fact tables, reports, data quality checks and models."""

__version__ = "0.1.0"
