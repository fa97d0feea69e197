"""Writers for Parquet stores, CSV exports and intermediate results."""
