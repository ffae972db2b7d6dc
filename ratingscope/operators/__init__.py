"""Reusable DataFrame operators: profiles, quantiles, correlation, relations, vectors, models."""
