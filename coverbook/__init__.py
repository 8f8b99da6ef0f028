"""Spark jobs that turn a health-plan regulator's open data into market reports."""

__version__ = "0.1.0"
