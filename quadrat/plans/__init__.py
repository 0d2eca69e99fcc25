"""Utilities for scalable Spark plans: size-checked broadcasts, salting and lineage truncation."""
