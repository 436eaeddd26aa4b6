"""Readers and writers: Parquet tables, LAS folders, topics and relational databases."""
