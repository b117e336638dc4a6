"""Datasets for the operations dashboard: current conditions, alerts, cards and time series."""
