"""Batch jobs that maintain stored tables and files."""
