"""Merge supplier deliveries into the catalogue."""
