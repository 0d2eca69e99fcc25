"""Reusable DataFrame transformations, independent of the data source."""
