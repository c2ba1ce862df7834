"""Analytic steps, each a DataFrame -> DataFrame transformation."""
