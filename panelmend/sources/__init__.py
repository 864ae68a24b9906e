"""Readers for input tables and incoming CSV files, and fault-tolerant output writers."""
