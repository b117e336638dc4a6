"""Data sources and sinks: input directories, stored tables, scratch space and web services."""
