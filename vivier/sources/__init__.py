"""Readers and writers for every table, on any file system that Spark can access."""
