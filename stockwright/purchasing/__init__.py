"""Vendor spend, delivery performance and purchasing KPIs."""
