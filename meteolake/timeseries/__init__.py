"""Per-city time-series analyses."""
