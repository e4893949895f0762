"""Sinks that the indexer keeps in sync, and base classes for custom sinks."""
