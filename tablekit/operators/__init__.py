"""Reusable DataFrame operators, grouped by kind."""
