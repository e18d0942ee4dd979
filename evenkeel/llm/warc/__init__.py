"""Spark data source for web archives (WARC, ISO 28500), with helpers to read and write pages."""
