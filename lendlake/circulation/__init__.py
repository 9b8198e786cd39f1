"""Loan and reader reports, and loan table maintenance."""
