"""Penalty tuning, model comparison and error analysis."""
