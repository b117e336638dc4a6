"""Data quality and pipeline health checks, from polling through to the warehouse."""
