"""Spark jobs for supply-chain analytics on ERP data."""

__version__ = "0.1.0"
