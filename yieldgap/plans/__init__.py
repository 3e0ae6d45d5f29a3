"""Batch jobs that read and publish versions of a store."""
