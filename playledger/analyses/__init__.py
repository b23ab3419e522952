"""Analyses built on the star schema, grouped by business domain."""
