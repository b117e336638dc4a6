"""Reports over the full history of readings."""
