"""Clean, validate and upsert CSV exports into typed tables."""
