"""Batch jobs that build and update the warehouse."""
