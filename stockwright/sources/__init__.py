"""Readers for ERP tables, landed CSV exports and landed API pages."""
