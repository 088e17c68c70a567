"""Personalised recommendations, top-N charts, and user and movie similarity."""
