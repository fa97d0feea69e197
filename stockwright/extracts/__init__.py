"""Relational views over ERP tables, used as the source of every export."""
