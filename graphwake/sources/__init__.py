"""Readers for change messages and for content harvested from the repositories."""
