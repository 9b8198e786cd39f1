"""Audits and repairs for key and value constraints that the tables declare but do not enforce."""
