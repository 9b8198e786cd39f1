"""Predictive models trained on the catalogue and loan history."""
