"""Spatial and spatiotemporal analytics on Spark: queries, joins, zone reports and hot-spot statistics."""

__version__ = "0.1.0"
