"""Reusable DataFrame operators: newest-per-key, splits, metrics and
nearest-centre assignment."""
