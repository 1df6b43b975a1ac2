"""Readers and writers for text files, saved models, input tables and incremental tables."""
