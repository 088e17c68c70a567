"""Data quality audits for raw input files, rating sets and the movie catalogue."""
