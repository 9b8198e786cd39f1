"""Approximate metrics from mergeable sketches, for when exact results need a costly shuffle."""
