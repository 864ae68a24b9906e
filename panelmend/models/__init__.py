"""Boosted-tree models of cases and unit cost, trained with MLlib."""
