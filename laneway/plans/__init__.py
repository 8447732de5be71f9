"""Batch jobs: each reads stored tables from a data folder and returns (or writes) a result."""
