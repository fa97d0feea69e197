"""Open sales orders: supply status, reviews and month-end pacing."""
