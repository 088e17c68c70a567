"""Shared column expressions for parsing and validating ratings, dates and genres."""
