"""Descriptive statistics for the charts and tables that profile a ratings dataset."""
