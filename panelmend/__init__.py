"""Impute, validate and report on missing values in monthly panel data with PySpark."""

__version__ = "0.1.0"
