"""Spatial analyses of cities and their neighbours."""
