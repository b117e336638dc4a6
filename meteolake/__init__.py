"""Spark pipelines that turn polled JSON weather observations into a star schema, reports and road operations alerts."""
