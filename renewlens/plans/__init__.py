"""Batch jobs: each reads an input location and publishes tables to an output location."""
