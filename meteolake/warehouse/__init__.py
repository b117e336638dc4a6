"""The star schema of cities, conditions and readings, and the jobs that load and maintain it."""
