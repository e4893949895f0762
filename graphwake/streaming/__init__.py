"""Structured Streaming jobs: the continuous indexer and the monitors for its message stream."""
