"""Unoptimized single-node reference implementations of queries that cannot be expressed in SQL."""
