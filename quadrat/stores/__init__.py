"""Persistent tables maintained by jobs. Updates are idempotent and safe to interrupt."""
