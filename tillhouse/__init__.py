"""Tillhouse: a retail warehouse with data quality checks, reports and a churn model on Apache Spark."""

__version__ = "0.1.0"
