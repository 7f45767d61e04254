"""Readers and writers for individual files, ZIP archives, input datasets and tables."""
