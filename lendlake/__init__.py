"""Catalogue, loan and restocking analytics for lending libraries, built on Apache Spark."""

__version__ = "0.1.0"
