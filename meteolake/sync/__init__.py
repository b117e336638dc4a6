"""Replication of staged documents to the raw table."""
