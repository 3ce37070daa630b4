"""A retail-banking data warehouse and its analytics, as PySpark jobs."""

__version__ = "0.1.0"
