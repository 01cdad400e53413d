"""Staging views and marts built from the raw tables."""
