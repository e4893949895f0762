"""Parquet tables on shared storage that tolerate executor loss and interrupted runs."""
