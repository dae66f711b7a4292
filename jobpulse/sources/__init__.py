"""Readers for the raw layer: declared schemas, never inferred."""
