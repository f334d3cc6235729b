"""Readers for the input tables, the archive, the older feeds, object listings and databases."""
