"""Demand statistics, item classification and replenishment settings."""
