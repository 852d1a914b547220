"""Batch jobs. Each reads tables from a store and publishes its results there in one commit."""
