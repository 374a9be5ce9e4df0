"""Restartable batch jobs that chain operators between persisted tables."""
