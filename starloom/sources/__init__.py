"""Readers and writers for files, remote URLs and databases."""
