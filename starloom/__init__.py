"""Starloom turns raw CSV feeds into validated star schemas with Apache Spark."""

__version__ = "0.1.0"
