"""Catalogue search and inventory reports."""
